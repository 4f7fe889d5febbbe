"""Output writers. Each result is written to its own named subdirectory of the output directory.

A rerun overwrites only that result and leaves the rest of the output directory untouched.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from riskloom.frames import create_small_dataframe
from riskloom.functions.metrics import CONFUSION_MATRIX
from riskloom.schema import BYTE_ORDER_MARK

# Use RFC 4180 quoting and preserve surrounding whitespace, line breaks and microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The reader only distinguishes an empty cell (null) from a quoted empty string if nullValue is non-empty.
# These Unicode noncharacters are reserved for this kind of internal use.
_SENTINEL_TEXT = chr(0xFDD0) + chr(0xFDD1)


def write_table(frame: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    frame.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{output_dir}/{name}")


def write_csv(
    frame: DataFrame, output_dir: str, name: str, byte_order_mark: bool = False
) -> DataFrame:
    """Write UTF-8 CSV files with a header and return a DataFrame that reads them back.

    Set `byte_order_mark` to start each file with a BOM so that spreadsheet programs detect the encoding.
    """
    first_col, *other_cols = frame.columns
    output_df = (
        frame.toDF(BYTE_ORDER_MARK + first_col, *other_cols)
        if byte_order_mark
        else frame
    )
    csv_writer(output_df).mode("overwrite").save(f"{output_dir}/{name}")
    return csv_reader(frame.sparkSession, frame.schema).load(f"{output_dir}/{name}")


def write_json(
    frame: DataFrame, output_dir: str, name: str, folder_per: str | None = None
) -> DataFrame:
    """Write JSON Lines files, optionally partitioned by `folder_per`, and return a DataFrame that reads them back."""
    frame.write.mode("overwrite").partitionBy(folder_per or []).json(
        f"{output_dir}/{name}", ignoreNullFields=False
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .json(f"{output_dir}/{name}")
        .select(frame.columns)
    )


def write_metrics(metrics_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows with confusion counts to ``metrics`` as JSON, adding the matrix [[tn, fp], [fn, tp]] to each."""
    stored_df = write_json(
        metrics_df.selectExpr("*", f"{CONFUSION_MATRIX} AS confusion"),
        output_dir,
        "metrics",
    )
    return stored_df.drop("confusion")


def write_document(
    spark: SparkSession, document: Mapping, output_dir: str, name: str
) -> None:
    """Write a single pretty-printed JSON document."""
    json_df = create_small_dataframe(
        spark, [[json.dumps(document, ensure_ascii=False, indent=2)]], "value string"
    )
    json_df.coalesce(1).write.mode("overwrite").text(f"{output_dir}/{name}")


def csv_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through `csv_reader`."""
    return frame.write.format("csv").options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader for files written by `csv_writer`."""
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "nullValue": _SENTINEL_TEXT,
        "mode": "FAILFAST",
    }
    return spark.read.format("csv").schema(schema).options(**options)
