"""Idempotent Parquet sinks for streaming queries.

Each batch writes the partition ``batch_id=<n>``. A batch replayed after a restart overwrites the same
partition, and readers skip a partition until it is committed, so rows are never lost or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, create_small_dataframe
from riskloom.workspace import exists, list_dir

_BATCH, _MERGED = "batch_id", "merged_through"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class AppendOnlyTable:
    """A table to which each batch appends rows.

    Every `merge_every` batches, those not yet compacted are rewritten into a few large files under
    ``merged_through=<n>``, which readers use instead. The partitions of batches before n are then no longer needed.
    """

    def __init__(self, path: str, schema: str, merge_every: int | None = 100):
        self.path = path
        self.schema = schema
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch and run compaction if it is due."""
        self._write_folder(df, _BATCH, batch_id)
        if self.merge_every and (batch_id + 1) % self.merge_every == 0:
            spark = df.sparkSession
            if uncompacted_ids := self._batches_after(
                spark, self._complete(spark, _MERGED)
            ):
                compacted_df = (
                    self._read_folders(spark, _BATCH, uncompacted_ids)
                    .drop(_BATCH)
                    .hint("rebalance")
                )
                self._write_folder(compacted_df, _MERGED, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed batches."""
        compaction_ids = self._complete(spark, _MERGED)
        recent_df = self._read_folders(
            spark, _BATCH, self._batches_after(spark, compaction_ids)
        ).drop(_BATCH)
        return (
            self._read_folders(spark, _MERGED, compaction_ids)
            .drop(_MERGED)
            .union(recent_df)
            if compaction_ids
            else recent_df
        )

    def _folder(self, partition_col: str, batch_id: int) -> str:
        return f"{self.path}/{partition_col}={batch_id}"

    def _complete(self, spark: SparkSession, partition_col: str) -> list[int]:
        """Return the sorted batch IDs of the committed `partition_col` partitions.

        Partitions are written sequentially, so only the last one can be uncommitted.
        """
        name_parts = (name.partition("=") for name in list_dir(spark, self.path))
        batch_ids = sorted(
            int(value) for column, _, value in name_parts if column == partition_col
        )
        if batch_ids and not exists(
            spark, f"{self._folder(partition_col, batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def _batches_after(
        self, spark: SparkSession, compaction_ids: Sequence[int]
    ) -> list[int]:
        return [
            batch_id
            for batch_id in self._complete(spark, _BATCH)
            if not compaction_ids or batch_id > compaction_ids[-1]
        ]

    def _write_folder(self, df: DataFrame, partition_col: str, batch_id: int) -> None:
        df.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True).parquet(
            self._folder(partition_col, batch_id)
        )

    def _read_folders(
        self, spark: SparkSession, partition_col: str, batch_ids: Sequence[int]
    ) -> DataFrame:
        schema = f"{self.schema}, {partition_col} bigint"
        if not batch_ids:
            return create_small_dataframe(spark, [], schema)
        paths = (self._folder(partition_col, batch_id) for batch_id in batch_ids)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)


class UpsertTable(AppendOnlyTable):
    """A table into which each batch upserts rows by key.

    A batch writes only the keys it changed, and readers select the latest row for each key. Every
    `snapshot_every` batches a full snapshot is written instead, so reads never need to scan earlier batches.
    """

    def __init__(
        self, path: str, schema: str, keys: Sequence[str], snapshot_every: int = 50
    ):
        super().__init__(path, schema, merge_every=None)
        self.keys = keys
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, which must have at most one row per key."""
        if batch_id > 0 and self._is_snapshot(batch_id):
            previous_df = self.read(df.sparkSession, before=batch_id).selectExpr(
                "*", "0 AS batch_id"
            )
            df = self._newest(
                previous_df.unionByName(df.selectExpr("*", "1 AS batch_id"))
            )
        super().write(df, batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest row for each key, considering only batches earlier than `before` if it is set."""
        batch_ids = [
            batch_id
            for batch_id in self._complete(spark, _BATCH)
            if before is None or batch_id < before
        ]
        snapshot_id = max(filter(self._is_snapshot, batch_ids), default=0)
        ids_to_read = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        versions_df = self._read_folders(spark, _BATCH, ids_to_read)
        return (
            self._newest(versions_df)
            if len(ids_to_read) > 1
            else versions_df.drop("batch_id")
        )

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id % self.snapshot_every == 0

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        output_cols = [name for name in versions_df.columns if name != "batch_id"]
        value_cols = ", ".join(name for name in output_cols if name not in self.keys)
        latest_df = aggregate(
            versions_df,
            self.keys,
            {"newest": f"max_by(struct({value_cols}), batch_id)"},
        )
        return latest_df.select(*self.keys, "newest.*").select(output_cols)
