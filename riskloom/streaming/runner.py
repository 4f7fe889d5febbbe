"""Helpers for starting streaming queries and deduplicating records across micro-batches."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.streaming.tables import AppendOnlyTable
from riskloom.workspace import session_settings

# All rows in a micro-batch get the same timestamp, which Spark logs and reuses if the batch is replayed.
BATCH_TIME = "current_timestamp() AS batch_time"

# In an update-mode aggregation over `BATCH_TIME`, true if the group first appears in the current batch.
# Unlike dropDuplicates, this combines duplicates before the shuffle, so a hot key does not overload one task.
IS_FIRST_ARRIVAL = "min(batch_time) = max(batch_time)"

# Keep unbounded state on disk in RocksDB, and checkpoint only each batch's changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each state partition writes files in every batch, and a few partitions suffice for a few thousand counters.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


class RunningStream(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: AppendOnlyTable

    def result(self, spark: SparkSession) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read(spark)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint`` in `output_dir`.

    Run a micro-batch every `trigger_interval` (e.g. ``"1 minute"``) or, if it is unset, process all
    available data and stop. `state_conf` applies to this query only.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with session_settings(stream_df.sparkSession, state_conf or {}):
        return writer.start()
