"""URL rules match as specified, and the gradient-boosted classifier generalizes to unseen URLs."""

import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from riskloom.frames import create_small_dataframe
from riskloom.llm.queries import url_verdicts
from riskloom.llm.url_filter import classify_urls, probability_sql, train_url_model
from tests.compare import assert_same_rows
from tests.llm.samples import collect_by_id, generate_text

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/A?x=/1#f",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/#\n", "com", "/de/", "com/de/", "block"),
    ("http://É.com/DE/\n", "É.com", "/DE/\n", None, "allow"),
    (
        "http://a.com/fr/" + "x" * 50_000,
        "a.com",
        "/fr/" + "x" * 50_000,
        "com/fr/",
        "allow",
    ),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parses_host_and_path_and_applies_rules(spark, data_with):
    pages = [{"page_id": i, "url": case[0]} for i, case in enumerate(CASES * 2)]
    verdicts_df = url_verdicts(spark, data_with(pages=pages)).drop("block_probability")
    assert_same_rows(verdicts_df, [(i, *case[1:]) for i, case in enumerate(CASES * 2)])


def test_holdout_accuracy_and_rule_precedence_over_model(spark):
    rng, rows = random.Random(4), []
    for i in range(900):
        domain = generate_text(i, 1)
        path = generate_text(-i, rng.randint(1, 3)).replace(" ", "/")
        blocked_urls = [
            f"http://{domain}.zip/{path}",
            f"http://{rng.getrandbits(48):x}.com/{path}?a={i}&b=1&c=2",
        ]
        rows.append(
            (
                i,
                (
                    blocked_urls[i % 2]
                    if i % 3 == 0
                    else f"http://{domain}.{rng.choice(['com', 'org'])}/{path}"
                ),
            )
        )
    pages = create_small_dataframe(spark, rows, "page_id long, url string")
    pages = pages.selectExpr(
        "*",
        "page_id % 3 = 0 AS blocked",
        "1 AS host",
        "2 AS suffix",
        "3 AS rule",
        "4 AS label",
    )
    model = train_url_model(
        pages.filter("page_id < 600"), sample_urls=300, tree_count=4
    )

    predictions = collect_by_id(
        classify_urls(pages.filter("page_id >= 600"), model, {}), "page_id"
    )
    assert (
        sum(
            (row.verdict == "block") == (page_id % 3 == 0)
            for page_id, row in predictions.items()
        )
        >= 0.98 * 300
    )
    assert classify_urls(pages.filter("page_id = 0"), model, {"zip/": "allow"}).first()[
        3:5
    ] == ("zip/", "allow")


def test_feature_values(spark):
    rows = [(1, "a://b-1.cc/d/e?f&g", True), (None, None, None)]
    labelled_df = create_small_dataframe(
        spark, rows, "page_id int, url string, blocked boolean"
    )
    model = train_url_model(labelled_df)
    assert {row.verdict for row in classify_urls(labelled_df, model, {}).collect()} == {
        "block"
    }
    entropy = math.log2(18) - (4 * math.log2(4) + 2 * math.log2(2)) / 18
    expected = {
        "path_depth": 2,
        "digit_ratio": 1 / 18,
        "entropy": entropy,
        "parameter_count": 2,
        "suffix_frequency": 1,
    }
    for name, value in expected.items():
        result_df = classify_urls(
            labelled_df.filter("page_id = 1"), model._replace(probability=name), {}
        )
        assert result_df.first().block_probability == pytest.approx(value)


def test_probability_sql_matches_fitted_model(spark):
    columns = (
        "id / 7 AS url_length",
        "id % 11 AS host_length",
        "double(id % 11 * id % 5 > 1) AS label",
    )
    df = spark.range(0, 300, 1, 1).selectExpr(*columns)
    features_df = VectorAssembler(
        inputCols=["url_length", "host_length"], outputCol="features"
    ).transform(df)
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(features_df)
    rows = (
        model.transform(features_df)
        .selectExpr("probability", probability_sql(model))
        .collect()
    )
    assert [actual for _, actual in rows] == pytest.approx(
        [expected[1] for expected, _ in rows]
    )
