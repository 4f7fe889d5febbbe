"""Deterministic sampling by a hash of each row's values, stable across task retries and partitionings."""

from pyspark.sql import DataFrame

from riskloom.frames import aggregate, lookup_join
from riskloom.workspace import checkpoint


def hash_to_uniform(hash_expr: str) -> str:
    """Return a SQL expression that maps a 64-bit hash to a uniform value strictly between 0 and 1."""
    return f"((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}D)"


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample at most `limit` distinct rows uniformly by hash, either overall or for each value of column `per`.

    An initial scan estimates the distinct row count, so only about twice the sample size is shuffled.
    """
    hashed = df.selectExpr("*", f"{hash_to_uniform('xxhash64(*)')} AS _draw")
    counts = aggregate(
        hashed, [per] if per else [], {"_distinct": "approx_count_distinct(_draw)"}
    )
    pool_size = 2 * limit + 50
    if not per:
        pool = hashed.filter(f"_draw * {counts.first()[0]} < {pool_size}")
        return pool.distinct().orderBy("_draw").limit(limit).select(df.columns)
    pool = lookup_join(hashed, checkpoint(counts), [per], ["_draw"], "inner").filter(
        f"_draw * _distinct < {pool_size}"
    )
    ranked = pool.distinct().selectExpr(
        "*", f"row_number() OVER (PARTITION BY {per} ORDER BY _draw) AS _place"
    )
    return ranked.filter(f"_place <= {limit}").select(df.columns)
