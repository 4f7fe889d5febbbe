"""DataFrame utilities shared by all layers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from riskloom.errors import InputError
from riskloom.functions.sql import quoted
from riskloom.workspace import get_parallelism, session_settings

BROADCAST_BYTES = 32 * 2**20
LONG_TASK_BYTES = 2**30

_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def with_columns(frame: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    select_exprs = {name: quoted(name) for name in frame.columns}
    select_exprs |= {name: f"{sql} AS {quoted(name)}" for name, sql in columns.items()}
    return frame.selectExpr(*select_exprs.values())


def aggregate(
    frame: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute named aggregates from SQL expressions."""
    return frame.groupBy(*map(quoted, keys)).agg(*_to_aliased_columns(measures))


def aggregate_and_explode(
    frame: DataFrame, keys: Sequence[str], generator_expr: str
) -> DataFrame:
    """Group by `keys` and emit multiple rows per group, using an `explode_rows` expression over aggregates."""
    return frame.groupBy(*map(quoted, keys)).agg(F.expr(generator_expr))


def filter_without_pushdown(frame: DataFrame, condition: str) -> DataFrame:
    """Filter on columns that are expensive to compute, such as a model's probability.

    Predicate pushdown moves a plain filter below the projections, evaluating them twice. A generator is not moved.
    """
    return frame.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    with session_settings(frame.sparkSession, _COALESCE_PARTITIONS_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work; a no-op if streaming or already parallel enough."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or 2 * frame.rdd.getNumPartitions() > num_cores:
        return frame
    return frame.repartition(num_cores)


def coalesce_for_scan(frame: DataFrame) -> DataFrame:
    """Coalesce partitions for a sketch or histogram whose per-task state doesn't shrink with the partition size.

    Each task reads at most `LONG_TASK_BYTES` by Spark's estimate, so rerunning a failed or slow task is cheap.
    """
    size_in_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return frame.coalesce(
        min(
            max(
                get_parallelism(frame.sparkSession),
                size_in_bytes // LONG_TASK_BYTES + 1,
            ),
            2**31 - 1,
        )
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether the data, including strings and arrays, fits in `BROADCAST_BYTES`. It should be cheap to scan."""
    size_exprs = [f"{8 + 8 * len(materialized_df.columns)}L"]
    for field in materialized_df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType):
            size_exprs.append(
                f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            )
    return (
        materialized_df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it `is_broadcastable`; otherwise return it unchanged."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    scatter: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a materialized lookup `table` with one row per join key, handling key skew.

    A small table is broadcast. Otherwise `rows` is salted by a hash of the `scatter` columns, and each lookup row
    is replicated only for the salts that occur with its key, which spreads hot keys evenly across tasks.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    salt_col = unique_column_name(rows, "salt")
    salted_df = rows.withColumn(
        salt_col,
        F.pmod(F.xxhash64(*map(quoted, scatter)), get_parallelism(rows.sparkSession)),
    )
    salted_lookup_df = (
        salted_df.select(*keys, salt_col).distinct().join(table, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_col], how).drop(salt_col)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of local rows, such as a report or fitted parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(frame: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise an `InputError` listing any required columns that are missing."""
    missing_columns = [name for name in required_columns if name not in frame.columns]
    if missing_columns:
        raise InputError(f"Required columns are absent: {', '.join(missing_columns)}")


def _to_aliased_columns(columns: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items()]
