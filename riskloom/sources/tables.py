"""Read Parquet tables from a data directory. Each table is a file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError
from riskloom.schema import TABLE_SCHEMAS
from riskloom.workspace import exists, is_file

MAX_BYTES_PER_BATCH = 256 * 2**30

# A file stream skips files much older than the newest one it has seen; late files must never be skipped.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without enforcing a schema, so that missing columns can be reported."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of `table_name`.

    Each micro-batch is limited to `files_per_batch` files if set, or to `MAX_BYTES_PER_BATCH` otherwise,
    so a backlog is processed incrementally.
    """
    if not exists(spark, path):
        raise InputError(f"The input is absent: {path}")
    if is_file(spark, path):
        # A file stream requires a directory or a glob, so build a glob that matches only this file.
        path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(maxFileAge=_MAX_FILE_AGE, **limit)
        .parquet(path)
    )
