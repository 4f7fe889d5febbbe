"""Token counting with a cache keyed by content digest and tokenizer digest.

A corpus is recounted after every change and contains many duplicates, so only digests are joined to the cached
counts. On a cache miss, one copy of the text is tokenized and its count is appended to the cache.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.frames import aggregate, broadcast_if_small, lookup_join
from riskloom.llm.repeats import with_occurrence_index
from riskloom.llm.texts import VALID_UTF8_TEXT
from riskloom.llm.tokenizer import Tokenizer
from riskloom.workspace import exists, materialize_to_parquet

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_DIGEST = "unhex(sha2(content, 256)) AS digest"

# Row key that distinguishes duplicates of a text, compact enough that the selected keys can usually be broadcast.
_COPY = "xxhash64(doc_id, serial) AS copy"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    content: str = VALID_UTF8_TEXT,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of its normalised content (0 if no text).

    `content` is the SQL expression to hash and count. By default it only converts null to empty and replaces invalid
    bytes, since further normalisation can change the count. `cache_dir` holds one append-only Parquet directory per
    tokenizer digest. Duplicate entries from concurrent runs are harmless. Duplicate rows each get a result, but
    their text is tokenized only once.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir}/tokenizer={tokenizer.digest}"
    contents = with_occurrence_index(
        docs.selectExpr("doc_id", f"coalesce({content}, '') AS content"),
        content="content",
    )
    hashed = materialize_to_parquet(
        contents.selectExpr(
            "doc_id", _DIGEST, _COPY, "bigint(octet_length(content)) AS n_bytes"
        )
    )
    digests = aggregate(hashed, ["digest"], {"copy": "min(copy)"})

    misses = (
        digests.join(_read_cache(spark, folder), "digest", "left_anti")
        if exists(spark, folder)
        else digests
    )
    misses = materialize_to_parquet(misses.select("copy"))
    if not (misses.isEmpty() and exists(spark, folder)):
        uncached = contents.selectExpr("content", _COPY).join(
            broadcast_if_small(misses), "copy", "left_semi"
        )
        new_entries = uncached.select(
            F.expr(_DIGEST), _token_count(tokenizer, "content").alias("n_tokens")
        )
        new_entries.distinct().write.mode("append").parquet(folder)

    counts = materialize_to_parquet(
        _read_cache(spark, folder).join(digests, "digest", "left_semi").distinct()
    )
    return lookup_join(hashed, counts, ["digest"], ["copy"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(folder)


def _token_count(tokenizer: Tokenizer, column: str) -> Column:
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.diff(offsets) for _, _, offsets in tokenizer.encode(texts)]
            )
        )

    return F.arrow_udf(token_count, "bigint")(column)
