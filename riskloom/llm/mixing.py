"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, its documents are
ordered by an exponential random key divided by their quality, and selected until their cumulative size reaches it.

Sources are never fully sorted. Sizes are summed per key bucket, and only the bucket in which the quota is reached
is sorted; the bucket count and bucket size are both about the square root of the source's row count. This gives one
cutoff key per source, so documents can be selected by comparing their key with it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.frames import aggregate, lookup_join, unique_column_name
from riskloom.functions.sql import literal, number_array
from riskloom.llm.repeats import with_occurrence_index
from riskloom.llm.sampling import hash_to_uniform
from riskloom.llm.texts import HAS_WORDS, WORD_COUNT
from riskloom.operators.ordering import number_rows, sum_before
from riskloom.workspace import checkpoint, materialize_to_parquet

SEED = 42

# Scores 1 for plain prose, falling to 0.5 at one markup character or exclamation mark per 100 bytes.
PROSE_QUALITY = r"1 / (1 + 100D * regexp_count(text, r'[!#$%&*<>|]') / greatest(octet_length(text), 1))"

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "named_struct('source', string(source))"
_QUALITY_LIMIT = 1e100


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources in code point order and nulls last."""
    sources = checkpoint(
        docs.selectExpr(
            "string(source) AS source", "source IS NULL AS unnamed"
        ).distinct()
    )
    numbered = number_rows(sources, [], ["unnamed", "source"], "place")
    return numbered.selectExpr(
        "source",
        f"{number_array(weights)}[int((place - 1) % {len(weights)})] AS weight",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    size: str = WORD_COUNT,
    quality: str = PROSE_QUALITY,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A budget of `total_share` times the total size is allocated by `weights` (``source``, ``weight``). Each target is
    capped at `max_epochs` times the source size, and the excess is redistributed. Documents are never split, so a
    source misses its target by at most half a document. `size` and `quality` are SQL expressions, such as the name
    of a token count column.

    Null is treated as a separate source. Sources without a positive weight and zero-size documents get no copies.
    Documents with null or non-positive quality are sampled last. Rows with duplicate or null ids each get their own
    sampling key. Existing columns with the same name as an output column are overwritten.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("origin", "plan", "own_size", "own_key", "serial")
    ]
    origin_col, plan_col, size_col, key_col, occurrence_col = temp_cols
    # Checking for one word is enough here, and avoids recounting all words if the caller drops ``size``.
    has_size = HAS_WORDS if size == WORD_COUNT else f"{size_col} > 0"
    size = f"greatest(bigint({size}), 0)"
    clamped_quality = f"least(greatest(nanvl(double({quality}), 0D), {literal(1 / _QUALITY_LIMIT)}), {literal(_QUALITY_LIMIT)})"
    docs = with_occurrence_index(
        docs, occurrence_col, f"{_SOURCE_KEY}, {size}, {clamped_quality}"
    )
    key_sql = f"-ln({hash_to_uniform(f'xxhash64(doc_id, {seed}, nullif({occurrence_col}, 0))')}) / {clamped_quality}"
    sampling_keys = materialize_to_parquet(
        docs.selectExpr(
            f"{_SOURCE_KEY} AS origin", f"{size} AS size", f"{key_sql} AS key"
        )
    )
    quotas = _compute_quotas(sampling_keys, weights, total_share, max_epochs)
    plans = checkpoint(
        quotas.join(_compute_cutoffs(sampling_keys, quotas), "origin", "left")
    )

    plans = plans.selectExpr(
        f"origin AS {origin_col}",
        f"struct(source_size, target, epochs, cutoff, inclusive) AS {plan_col}",
    )
    docs_with_plan = lookup_join(
        docs.withColumn(origin_col, F.expr(_SOURCE_KEY)),
        plans,
        [origin_col],
        ["doc_id"],
    )
    docs_with_plan = docs_with_plan.withColumns(
        {size_col: F.expr(size), key_col: F.expr(key_sql)}
    )
    is_sampled = f"{key_col} < {plan_col}.cutoff OR {key_col} = {plan_col}.cutoff AND {plan_col}.inclusive"
    output_exprs = {
        "size": size_col,
        "source_size": f"{plan_col}.source_size",
        "target": f"{plan_col}.target",
        "copies": f"IF({has_size}, {plan_col}.epochs + IF({is_sampled}, 1, 0), 0)",
    }
    return docs_with_plan.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    ).drop(*temp_cols)


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a one-based ``epoch``."""
    return mixed.withColumn(
        "epoch", F.expr("explode(slice(sequence(0, copies), 2, copies))")
    )


def _compute_quotas(
    sampling_keys: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a remainder (``rest``), and its bucket resolution."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").selectExpr(
        f"{_SOURCE_KEY} AS origin", "weight"
    )
    sources = aggregate(
        sampling_keys,
        ["origin"],
        {"source_size": "sum(size)", "resolution": "ceil(sqrt(count(*)) / 4)"},
    )
    sources = sources.join(
        aggregate(valid_weights, ["origin"], {"weight": "double(max(weight))"}),
        "origin",
        "left",
    )
    sources = checkpoint(
        sources.fillna({"weight": 0.0}).withColumn(
            "most", F.col("source_size") * float(max_epochs)
        )
    )
    target_sql = (
        f"least(most, weight * {literal(_size_per_weight(sources, total_share))})"
    )
    return sources.selectExpr(
        "origin",
        "source_size",
        "resolution",
        f"{target_sql} AS target",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS epochs",
        "target - epochs * source_size AS rest",
    )


def _size_per_weight(sources: DataFrame, total_share: float) -> float:
    """Compute the size allocated per unit of weight, redistributing the excess until no more sources hit their cap."""
    unit_size, prev_num_capped = 0.0, None
    while True:
        is_capped = f"weight * {literal(unit_size)} >= most"
        remaining_budget, uncapped_weight, num_capped = sources.selectExpr(
            f"{literal(float(total_share))} * sum(source_size) - sum(IF({is_capped}, most, 0))",
            f"sum(IF({is_capped}, 0, weight))",
            f"count_if({is_capped})",
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return unit_size
        unit_size = max(unit_size, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _compute_cutoffs(sampling_keys: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute the cutoff key for each source with a remainder; it is inclusive unless that is further from the target."""
    remaining_quotas = quotas.filter("rest > 0").select("origin", "resolution", "rest")
    bucketed = lookup_join(
        sampling_keys, remaining_quotas, ["origin"], ["key"], "inner"
    )
    # The logarithm of an exponential key has a density of at most 1/e, regardless of the quality distribution.
    bucketed = bucketed.selectExpr(
        "origin", "key", "size", "rest", "floor(ln(key) * resolution) AS bucket"
    )
    boundary_buckets = checkpoint(_find_quota_boundary(bucketed, "bucket").drop("size"))
    boundary_rows = lookup_join(
        bucketed.drop("rest"), boundary_buckets, ["origin", "bucket"], ["key"], "inner"
    )
    return _find_quota_boundary(boundary_rows, "key").selectExpr(
        "origin", "key AS cutoff", "2 * rest >= size AS inclusive"
    )


def _find_quota_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find each source's `order_col` value where the cumulative size reaches ``rest``, and the quota remaining for it."""
    totals = aggregate(
        df, ["origin", order_col], {"size": "sum(size)", "rest": "max(rest)"}
    )
    with_remainder = totals.withColumn(
        "rest", F.expr(f"rest - {sum_before('size', ['origin'], order_col)}")
    )
    return with_remainder.filter("rest > 0 AND rest <= size")
