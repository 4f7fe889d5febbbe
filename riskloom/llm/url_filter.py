"""URL classification using host and path rules, falling back to gradient-boosted trees on lexical features.

The trees are trained with MLlib and compiled to a single SQL expression, so inference is a projection
plus a join to the suffix statistics, all in generated JVM code.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from riskloom.frames import aggregate, lookup_join
from riskloom.functions.numeric import codegen_safe_sum, sigmoid
from riskloom.functions.sql import literal, literals, lookup
from riskloom.llm.sampling import bounded_sample
from riskloom.llm.texts import lower_ascii
from riskloom.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
SAMPLE_URLS = 50_000

# Keywords that indicate adult, gambling, drug-selling, advertising and spam hosts.
BLOCKLIST_KEYWORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
_URLS_PER_TASK = 25_000

_CHARACTER_FREQUENCIES = "transform(array_distinct(split(url, '')), c -> 1 - length(replace(url, c, '')) / length(url))"
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"IF(url = '', 0D, aggregate({_CHARACTER_FREQUENCIES}, 0D, (bits, share) -> bits - share * log2(share)))",
    "parameter_count": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "suffix_length": "length(suffix)",
}
_FEATURES = [*_LEXICAL_FEATURES, "suffix_frequency", "suffix_block_share"]


class UrlModel(NamedTuple):
    """Labelled URL counts, per host suffix and overall, and the SQL expression for the block probability."""

    suffixes: DataFrame
    urls: int
    blocked: int
    probability: str


def label_by_keywords(
    pages: DataFrame, keywords: Collection[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Bootstrap labels for unlabelled data: ``url`` and ``blocked``, true if a keyword is a whole word in the host."""
    return _parse_urls(pages.select("url")).selectExpr(
        "url",
        f"arrays_overlap(split(host, '[^a-z]+'), array({literals(keywords)})) AS blocked",
    )


def train_url_model(
    labelled: DataFrame,
    sample_urls: int = SAMPLE_URLS,
    tree_count: int = 12,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, ignoring rows with a null label.

    Suffix statistics use all labelled rows, while the trees are fitted on at most `sample_urls` distinct rows.
    If the sample has only one class, the model always predicts it. With no labelled rows, it allows every URL.
    """
    training = labelled.selectExpr("url", "boolean(blocked) AS blocked").filter(
        "blocked IS NOT NULL"
    )
    counts = {"suffix_urls": "count(*)", "suffix_blocked": "count_if(blocked)"}
    suffixes = checkpoint(aggregate(_parse_urls(training), ["suffix"], counts))
    model = UrlModel(
        suffixes,
        *suffixes.selectExpr(*(f"nvl(sum({name}), 0)" for name in counts)).first(),
        "0D",
    )

    sample = _with_features(
        _parse_urls(bounded_sample(training, sample_urls)), model, "url"
    )
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        sample
    )
    num_partitions = 1 + min(model.urls, sample_urls) // _URLS_PER_TASK
    vectors = checkpoint(
        vectors.selectExpr("features", "double(blocked) AS label").repartition(
            num_partitions
        )
    )
    min_label, max_label = vectors.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return model._replace(probability=literal(max_label or 0.0))
    booster = GBTClassifier(
        maxIter=tree_count,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInfoGain=1e-9,
        seed=42,
    )
    return model._replace(probability=probability_sql(booster.fit(vectors)))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_probability`` per row.

    `rules` maps patterns such as ``example.org/news/`` to ``allow`` or ``block``. A rule matches by path prefix on
    its host and all subdomains. The longest rule takes precedence, with ties going to the longer host. If no rule
    matches, a URL is blocked at or above `threshold`. A null URL or one without ``://`` has an empty host and path.
    """
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        matches = f"endswith('.' || host, {literal(f'.{host.lower()}')}) AND startswith(path, {literal(slash + path)})"
        cases.append(f"WHEN {matches} THEN {literal(rule)}")
    model_verdict = (
        f"IF(block_probability >= {literal(threshold)}, '{BLOCK}', '{ALLOW}')"
    )
    scored = _with_features(
        _parse_urls(pages.select("page_id", "url")), model, "page_id"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        f"CASE {' '.join(cases)} END AS rule" if rules else "string(NULL) AS rule",
        f"{model.probability} AS block_probability",
    )
    verdict = lookup("rule", rules, model_verdict) if rules else model_verdict
    return scored.selectExpr(
        "page_id", "host", "path", "rule", f"{verdict} AS verdict", "block_probability"
    )


def probability_sql(booster: GBTClassificationModel) -> str:
    """Compile fitted trees to a SQL expression over the feature columns that reproduces the model's probability."""

    def node_to_sql(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
        if not split:
            return literal(float(line.removeprefix("Predict: ")))
        left = node_to_sql(lines)
        _ = next(lines)
        right = node_to_sql(lines)
        return f"IF({_FEATURES[int(split[1])]} <= {literal(float(split[2]))}, {left}, {right})"

    trees = (
        node_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in booster.trees
    )
    return sigmoid(
        codegen_safe_sum(
            [
                f"{literal(2 * weight)} * {tree}"
                for weight, tree in zip(booster.treeWeights, trees)
            ]
        )
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    filled = urls.selectExpr("* EXCEPT (url)", "coalesce(url, '') AS url")
    host = lower_ascii("regexp_extract(url, '://([^/?#]*)')")
    parsed = filled.selectExpr(
        "*", f"{host} AS host", "regexp_extract(url, '://[^/?#]*([^?#]*)') AS path"
    )
    return parsed.selectExpr(
        "*", "substring_index(substring_index(host, '.', -1), ':', 1) AS suffix"
    )


def _with_features(parsed: DataFrame, model: UrlModel, salt_column: str) -> DataFrame:
    overall_rate = literal(model.blocked / max(model.urls, 1))
    smoothed_rate = f"(suffix_blocked + {_PRIOR_URLS} * {overall_rate}) / (suffix_urls + {_PRIOR_URLS})"
    features = _LEXICAL_FEATURES | {
        "suffix_frequency": f"nvl(suffix_urls, 0) / {max(model.urls, 1)}",
        "suffix_block_share": f"nvl({smoothed_rate}, {overall_rate})",
    }
    joined = lookup_join(parsed, model.suffixes, ["suffix"], [salt_column])
    return joined.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in features.items())
    )
