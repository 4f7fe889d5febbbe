"""Disambiguate rows with duplicate ids, so that even heavily duplicated rows can be partitioned and sampled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import is_broadcastable
from riskloom.operators.ordering import number_rows
from riskloom.workspace import checkpoint, materialize_to_parquet

# Wrap the id in a struct to make the join key null-safe.
_ID = "struct(doc_id) AS id"


def with_occurrence_index(
    docs: DataFrame, name: str = "serial", content: str = "text"
) -> DataFrame:
    """Add column `name` with a 0-based row index within each ``doc_id``, including null.

    Rows are ordered by a hash of the SQL expression `content`, so indices are stable across partitionings and
    retries. If all ids are unique, only the id column is scanned. Otherwise, rows with duplicate ids are numbered
    by range partition and materialized; the rest avoid a shuffle unless the duplicate ids are too many to broadcast.
    """
    dup_ids = checkpoint(
        docs.groupBy("doc_id").count().filter("count > 1").selectExpr(_ID)
    )
    if not dup_ids.count():
        return docs.selectExpr("*", f"0L AS {name}")
    keyed = docs.selectExpr(_ID, f"xxhash64({content}) AS content", "struct(*) AS row")
    if not is_broadcastable(dup_ids):
        return _materialize_occurrence_index(keyed, name)
    unique_docs = keyed.join(F.broadcast(dup_ids), "id", "left_anti").selectExpr(
        "row.*", f"0L AS {name}"
    )
    return unique_docs.union(
        _materialize_occurrence_index(
            keyed.join(F.broadcast(dup_ids), "id", "left_semi"), name
        )
    )


def _materialize_occurrence_index(keyed: DataFrame, name: str) -> DataFrame:
    # Row ids let identical rows span range partitions. Materialize them first, since a retry could change them.
    with_row_ids = materialize_to_parquet(
        keyed.withColumn("place", F.monotonically_increasing_id())
    )
    numbered = number_rows(with_row_ids, ["id"], ["content", "place"], "number")
    return materialize_to_parquet(numbered.selectExpr("row.*", f"number - 1 AS {name}"))
