"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Features, rules and trees are all SQL expressions, so classifying URLs is a projection that never leaves the JVM. The
trees are trained with MLlib on a bounded sample of the labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.scratch import store
from desktriage.runtime import MAX_BROADCAST_ROWS

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_KINDS = ("domain", "extension")
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_STRENGTH = 20
_ROWS_PER_TRAINING_TASK = 25_000


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule matching a host and all its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to a ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``. Empty without ``://``."""
    return _extract_url_part(url, 2)


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical feature expressions for a URL, keyed by name. Null is treated as an empty string."""
    url = F.coalesce(url, F.lit(""))
    host = url_host(url)
    path = url_path(url)
    query = _extract_url_part(url, 3)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": _count_matches(host, r"[^.]+"),
        "host_hyphens": _count_matches(host, "-"),
        "longest_label": F.array_max(
            F.transform(F.split(host, r"\."), lambda label: F.length(label))
        ),
        "path_depth": _count_matches(path, "[^/]+"),
        "digit_ratio": _count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&;]+"),
        "query_length": F.length(query),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


@dataclass(frozen=True)
class UrlModel:
    """Per-suffix statistics, plus the trees compiled to a SQL log-odds expression over a ``features`` array."""

    suffixes: DataFrame
    blocked_share: float
    log_odds: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``block_probability`` column computed from ``url``."""
        features_df = _with_features(df, self.suffixes, self.blocked_share)
        probability = 1 / (1 + F.exp(-F.expr(self.log_odds)))
        return features_df.select(
            F.col("row").withField("block_probability", probability).alias("row")
        ).select("row.*")


def fit_url_model(
    labelled_df: DataFrame,
    trees: int = 20,
    max_depth: int = 4,
    max_training_rows: int = 100_000,
    seed: int = 42,
) -> UrlModel:
    """Fit a model on ``(url, blocked)``. Unlabelled rows are ignored; with no labels at all, nothing is blocked.

    Suffix statistics are computed over all labelled rows. The trees are trained on the ``max_training_rows`` distinct
    rows with the smallest seeded hashes.
    """
    train_df = labelled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna(subset="label")
    block_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    suffix_stats_df = _suffix_statistics(train_df, block_rate)
    if block_rate in (0, 1):
        return UrlModel(
            suffix_stats_df,
            block_rate,
            "double('inf')" if block_rate else "double('-inf')",
        )

    sample_df = (
        train_df.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "url"), "url", "label")
        .limit(max_training_rows)
    )
    features_df = store(
        _with_features(store(sample_df, "url-sample"), suffix_stats_df, block_rate),
        "url-features",
    )
    n_rows, n_features = features_df.agg(
        F.count("*"), F.max(F.size("features"))
    ).first()
    wide_df = features_df.select(
        "row.label", *(F.col("features")[i].alias(f"x{i}") for i in range(n_features))
    )
    assembled_df = VectorAssembler(
        inputCols=wide_df.columns[1:], outputCol="features"
    ).transform(wide_df)
    gbt = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed)
    model = gbt.fit(assembled_df.coalesce(1 + n_rows // _ROWS_PER_TRAINING_TASK))
    roots = [tree._java_obj.rootNode() for tree in model.trees]
    terms = [
        f"{2 * weight!r}D * {_tree_to_sql(root)}"
        for weight, root in zip(model.treeWeights, roots, strict=True)
    ]
    return UrlModel(suffix_stats_df, block_rate, " + ".join(terms))


def classify_urls(
    df: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each row's ``url``, adding ``block_probability``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule wins, with ties broken by list order. If no rule matches, ``rule`` is null and the model
    blocks URLs scoring at or above ``threshold``. A URL that is null or lacks ``://`` has an empty host and path and
    falls back to the model. Duplicate rows get the same verdict, and existing output columns are overwritten.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict must be 'allow' or 'block', not {sorted(invalid_verdicts)}."
        )
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    model_verdict = F.when(F.col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    decision = F.coalesce(*rule_matches, F.array(F.lit(None), model_verdict))
    parsed_df = model.score(df).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    return parsed_df.withColumns({"rule": decision[0], "verdict": decision[1]})


def _suffix_key(url: Column, kind: str) -> Column:
    """Build the suffix join key: the host's top-level domain or the path's file extension, prefixed with ``kind``."""
    url_part = url_host(url) if kind == "domain" else F.lower(url_path(url))
    return F.concat(
        F.lit(kind),
        F.regexp_extract(url_part, r"\.[a-z][a-z0-9-]{0,23}(?=(:[0-9]+)?\z)", 0),
    )


def _suffix_statistics(train_df: DataFrame, block_rate: float) -> DataFrame:
    suffix = F.explode(
        F.array(*(_suffix_key(F.col("url"), kind) for kind in _SUFFIX_KINDS))
    ).alias("suffix")
    smoothed_rate = (F.sum("label") + _PRIOR_STRENGTH * block_rate) / (
        F.count("*") + _PRIOR_STRENGTH
    )
    grouped = train_df.select(suffix, "label").groupBy("suffix")
    stats_df = store(
        grouped.agg(smoothed_rate.alias("share"), F.count("*").alias("urls")),
        "url-suffixes",
    )
    return F.broadcast(stats_df) if stats_df.count() <= MAX_BROADCAST_ROWS else stats_df


def _with_features(df: DataFrame, stats_df: DataFrame, block_rate: float) -> DataFrame:
    """Return ``(row, features)``. Input columns are nested in a struct to avoid name collisions in the joins."""
    lexical = F.array(*lexical_features(F.col("url").cast("string")).values()).cast(
        "array<double>"
    )
    features_df = df.select(F.struct("*").alias("row"), lexical.alias("features"))
    suffix_features = F.array(
        F.coalesce("share", F.lit(block_rate)), F.log1p(F.coalesce("urls", F.lit(0)))
    )
    for kind in _SUFFIX_KINDS:
        joined = features_df.withColumn(
            "suffix", _suffix_key(F.col("row.url"), kind)
        ).join(stats_df, "suffix", "left")
        features_df = joined.select(
            "row", F.concat("features", suffix_features).alias("features")
        )
    return features_df


def _tree_to_sql(node: JavaObject) -> str:
    if not node.numDescendants():
        return f"{node.prediction()!r}D"
    condition = (
        f"features[{node.split().featureIndex()}] <= {node.split().threshold()!r}D"
    )
    return f"if({condition}, {_tree_to_sql(node.leftChild())}, {_tree_to_sql(node.rightChild())})"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character.

    The text is bound to a lambda variable so that it is evaluated once rather than once per character.
    """

    def compute_entropy(value: Column) -> Column:
        distinct_chars = F.array_distinct(F.array_remove(F.split(value, ""), ""))
        frequencies = F.transform(
            distinct_chars,
            lambda char: 1 - F.length(F.replace(value, char)) / F.length(value),
        )
        return F.aggregate(
            frequencies,
            F.lit(0.0),
            lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
        )

    return F.transform(F.array(text), compute_entropy)[0]
