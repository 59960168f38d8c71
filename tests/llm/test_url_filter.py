"""Tests for URL filtering with rules and gradient-boosted trees. All URLs are synthetic."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from desktriage.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from desktriage.runtime import create_local_df
from tests.support import evaluate_expression, get_physical_plan

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "com", "/de/"),
]

EXPECTED_URL_VERDICTS = {
    "http://WWW.Example.ORG/es/1?x=/y#z": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
    "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "http://a.net/" + "x" * 200_000: ("a.net", "/" + "x" * 200_000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(spark, seed: int, count: int):
    """Generate URLs labelled as blocked for a random host, many query parameters, or both .exe and a suspicious TLD."""
    rng, rows = random.Random(seed), []
    for kind in rng.choices(range(7), k=count):
        host = (
            f"{rng.getrandbits(64):x}"
            if kind == 0
            else rng.choice(["news", "my-shop", "library", "www.town"])
        )
        query = "&".join(
            f"{name}=1"
            for name in "abcdefg"[
                : rng.randrange(5, 8) if kind == 1 else rng.randrange(3)
            ]
        )
        suffix = "invalid" if kind in (2, 3) else "example"
        extension = "exe" if kind in (2, 4) else "htm"
        rows.append(
            (
                f"https://{host}.{suffix}/{rng.randrange(10**4)}.{extension}?{query}",
                kind < 3,
            )
        )
    rows += [(None, False), ("https://unknown.example/", None)]
    return create_local_df(spark, rows, "url string, blocked boolean")


def test_extracts_lexical_features(spark):
    url = "ab://a-b.c1/ab/%20?a=b&c"
    feature_cols = [
        value.alias(name) for name, value in lexical_features(F.col("value")).items()
    ]
    features = evaluate_expression(
        spark, lambda _: F.struct(*feature_cols), [url, "aabb"]
    )
    assert (
        features[0].length,
        features[0].host_depth,
        features[0].path_depth,
        features[0].parameters,
    ) == (24, 2, 2, 2)
    assert (features[0].digit_ratio, features[0].escapes, features[1].entropy) == (
        3 / 24,
        1,
        1,
    )


def test_classifies_unseen_urls_without_python_udfs(spark):
    classified_df = classify_urls(
        make_labelled_urls(spark, 2, 400),
        [],
        fit_url_model(make_labelled_urls(spark, 1, 900), max_training_rows=700),
    )
    assert (
        classified_df.agg(
            F.avg(((F.col("verdict") == "block") == F.col("blocked")).cast("int"))
        ).first()[0]
        > 0.97
    )
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Pandas", "InArrow", "UDF")
    )


def test_applies_longest_matching_rule_and_retains_edge_case_rows(spark):
    untrained_model = fit_url_model(make_labelled_urls(spark, 0, 0).limit(0))
    conflicting_schema = "url string, host int, features int, suffix int"
    urls_df = create_local_df(
        spark, [(url, 1, 2, 3) for url in EXPECTED_URL_VERDICTS] * 2, conflicting_schema
    )
    classified_rows = classify_urls(urls_df, RULES, untrained_model).collect()
    assert len(classified_rows) == 2 * len(EXPECTED_URL_VERDICTS)
    for row in classified_rows:
        assert (
            row.host,
            row.path,
            row.rule,
            row.verdict,
            row.features,
            row.suffix,
        ) == (*EXPECTED_URL_VERDICTS[row.url], 2, 3)
    assert classify_urls(urls_df.limit(0), RULES, untrained_model).count() == 0
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        classify_urls(urls_df, [UrlRule("maybe", "org", "/")], untrained_model)


def test_compiled_trees_match_fitted_model_probabilities(spark, monkeypatch):
    original_fit, expected = GBTClassifier.fit, []

    def fit_and_score(estimator, vectors_df):
        model = original_fit(estimator, vectors_df)
        expected.extend(
            row.probability[1] for row in model.transform(vectors_df).collect()
        )
        return model

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_score)
    urls_df = make_labelled_urls(spark, 3, 200).dropna(subset="blocked").distinct()
    actual = [
        row.block_probability
        for row in fit_url_model(urls_df, trees=4).score(urls_df).collect()
    ]
    assert sorted(actual) == pytest.approx(sorted(expected)) and len(set(actual)) > 1


def test_breaks_rule_length_ties_by_list_order(spark):
    untrained_model = fit_url_model(make_labelled_urls(spark, 0, 0).limit(0))
    url_df = create_local_df(spark, [["x://a.org/b/"]], "url string")
    rules = [UrlRule("block", "a.org", "/"), UrlRule("allow", "org", "/b/")]
    assert [
        classify_urls(url_df, ordered_rules, untrained_model).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]
