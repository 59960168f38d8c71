"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated characters.

Each text is first normalized by :mod:`desktriage.llm.deobfuscation`. A logistic regression then scores the presence and
density of the words and stems associated with toxic examples. Weights are non-negative, so harmless words cannot offset
an insult, and sparse, so the model does not fit a few mislabelled examples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    build_byte_class_table,
    combine,
    sliding_uint64,
    hash_windows,
    mix64,
    bounds_to_row_indices,
    split_words,
)
from desktriage.llm.batches import Columns, TextChunks, map_texts, split_batches
from desktriage.llm.corpus import text_bytes
from desktriage.llm.deobfuscation import Decoder, fit_character_model
from desktriage.llm.scratch import store
from desktriage.runtime import collect_bounded, scratch_scope, ensure_min_parallelism

DEFAULT_TOXICITY_THRESHOLD = 0.3

_LETTER_BYTES = build_byte_class_table(r"[a-z\x80-\xFF]")
_STEM_LENGTHS = range(4, 9)
# Minimum likelihood-ratio (G-test) statistic for a stem to count as overrepresented in toxic examples.
_MIN_SIGNIFICANCE = 12.0
# Fitting fails if there are more significant stems than this.
_MAX_STEMS = 1_000_000
_PREFILTER_SIZE = 2**18
_LASSO, _RIDGE, _STEPS = 0.5, 0.1, 600


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters: the character model, sorted stem hashes, their presence and density weights, and the bias."""

    character_costs: np.ndarray
    stems: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and wordless texts score like those with no known stem."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.character_costs, self.stems, self.weights, self.bias)
        )

        def score_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            character_costs, stems, weights, bias = broadcast_model.value
            decoder = Decoder(character_costs)
            for batch in split_batches(
                pa.record_batch([column], ["text"]) for column in columns
            ):
                row_idx, stem_idx, values = _extract_sparse_features(
                    decoder.restore(batch["text"].to_pylist()), stems
                )
                yield pa.array(
                    _sigmoid(
                        bias
                        + np.bincount(
                            row_idx,
                            (values * weights[:, stem_idx]).sum(axis=0),
                            len(batch),
                        )
                    )
                )

        return F.arrow_udf(score_batches, "double")(text_bytes(text))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 16_000, seed: int = 42
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` ``(doc_id, toxic)``.

    The classifier is trained on the ``max_examples`` labelled documents with the smallest seeded hashes, after removing
    most near-duplicates. Every stem that is significant in that sample is a feature. Null labels and ids are ignored,
    and conflicting labels resolve to toxic. With no toxic examples, including empty input, the model rejects nothing.
    """
    spark = docs.sparkSession
    texts = ensure_min_parallelism(
        docs.select(
            F.coalesce("doc_id", F.lit(0)).alias("id"), text_bytes().alias("text")
        )
    )
    character_costs = fit_character_model(texts)

    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled_labels = labels_by_doc.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("long")).alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    labelled = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    normalize_fn = partial(
        _normalize_and_fingerprint_examples,
        spark.sparkContext.broadcast(character_costs),
    )
    normalized = map_texts(
        labelled.select("toxic", "text"),
        normalize_fn,
        "toxic long, family long, text binary",
    )
    with scratch_scope(spark):
        examples = store(
            normalized.groupBy("toxic", "family").agg(F.max("text").alias("text")),
            "examples",
        )
        n_examples, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        examples = ensure_min_parallelism(examples)
        stems = _select_significant_stems(examples, n_toxic / max(n_examples, 1))
        # Encode the label in the lowest bit of each example's key.
        keyed_examples = examples.select(
            F.shiftleft("family", 1).bitwiseOR(F.col("toxic")), "text"
        )
        schema = "key long, stem int, density double"
        features = map_texts(
            keyed_examples, partial(_emit_feature_entries, stems), schema
        ).toArrow()
    features = features.sort_by([("key", "ascending"), ("stem", "ascending")])
    return ToxicityModel(
        character_costs, stems, *_fit_weights(features, len(stems), n_examples, n_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity of ``text``. All rows are kept, including duplicates."""
    return ensure_min_parallelism(docs).withColumn(
        "score", model.score(docs.sparkSession)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return ensure_min_parallelism(docs).where(
        model.score(docs.sparkSession) < threshold
    )


def _select_significant_stems(examples: DataFrame, toxic_rate: float) -> np.ndarray:
    """Return the sorted hashes of the stems that are significantly overrepresented in toxic examples."""
    if not 0 < toxic_rate < 1:
        return np.empty(0, np.uint64)
    counts = map_texts(
        examples.select("toxic", "text"),
        _count_stems,
        "stem long, n long, toxic long",
        2**22,
    )
    n_total, n_toxic = F.sum("n"), F.sum("toxic")
    g_statistic = 2 * sum(
        F.coalesce(observed * F.log(observed / (n_total * expected_rate)), F.lit(0.0))
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_total - n_toxic, 1 - toxic_rate),
        )
    )
    stem_scores = counts.groupBy("stem").agg(
        F.when(n_toxic > n_total * toxic_rate, g_statistic).alias("evidence")
    )
    significant_rows = collect_bounded(
        stem_scores.where(F.col("evidence") >= _MIN_SIGNIFICANCE),
        _MAX_STEMS,
        "significant stems",
    )
    return np.sort(
        np.array([row.stem for row in significant_rows], np.int64).view(np.uint64)
    )


def _fit_weights(
    features: pa.Table, n_stems: int, n_examples: int, n_toxic: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by accelerated projected gradient descent.

    Examples with no stems are collapsed into two extra rows, weighted by their counts plus a prior that favours non-toxic.
    """
    keys, row_idx = np.unique(features["key"].to_numpy(), return_inverse=True)
    stem_idx = features["stem"].to_numpy()
    values = np.stack([np.ones(len(row_idx)), features["density"].to_numpy()])
    labels = np.append(keys & 1, [0, 1])
    n_toxic_without_stems = n_toxic - (keys & 1).sum()
    sample_weights = np.append(
        np.ones(len(keys)),
        [
            n_examples - len(keys) - n_toxic_without_stems + 0.9,
            n_toxic_without_stems + 0.1,
        ],
    )

    def compute_logits(coefficients: np.ndarray) -> np.ndarray:
        terms = (
            values * coefficients[:-1].reshape(2, n_stems).take(stem_idx, axis=1)
        ).sum(axis=0)
        return coefficients[-1] + np.bincount(row_idx, terms, len(labels))

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                *(
                    np.bincount(stem_idx, terms, n_stems)
                    for terms in values * residuals[row_idx]
                ),
                [residuals.sum()],
            ]
        )

    penalty_mask = np.append(np.ones(2 * n_stems), 0.0)
    lower_bounds = np.where(penalty_mask, 0.0, -np.inf)
    step_sizes = 1 / (
        compute_gradient(sample_weights * compute_logits(np.ones(len(penalty_mask))))
        / 4
        + _RIDGE
    )
    params = lookahead = np.zeros(len(penalty_mask))
    for step in range(_STEPS):
        gradient = compute_gradient(
            sample_weights * (_sigmoid(compute_logits(lookahead)) - labels)
        ) + penalty_mask * (_LASSO + _RIDGE * lookahead)
        prev_params = params
        params = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1].reshape(2, n_stems), float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_stems(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix, and the word count of each text."""
    words = split_words(texts, _LETTER_BYTES, lower=True)
    prefixes = sliding_uint64(words.data)[words.starts]
    word_lengths = words.ends - words.starts
    row_idx = [bounds_to_row_indices(words.bounds)]
    hashes = [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(word_lengths >= stem_length)
        prefixes = prefixes[long_enough]
        word_lengths = word_lengths[long_enough]
        row_idx.append(row_idx[-1][long_enough])
        hashes.append(mix64(prefixes & np.uint64(256**stem_length - 1)))
    return np.concatenate(row_idx), np.concatenate(hashes), np.diff(words.bounds)


def _extract_sparse_features(
    texts: Sequence[bytes], known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row indices, indices into ``known``, and the presence and density of each pair."""
    row_idx, hashes, n_words = _hash_stems(texts)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[known.view(np.int64) & (_PREFILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(
        prefilter[hashes.view(np.int64) & (_PREFILTER_SIZE - 1)]
    )
    stem_idx = np.searchsorted(known, hashes[candidates])
    is_match = known.take(stem_idx, mode="clip") == hashes[candidates]
    pairs, counts = np.unique(
        row_idx[candidates[is_match]] << 32 | stem_idx[is_match], return_counts=True
    )
    per_hundred_words = 100 * counts / (n_words[pairs >> 32] + 20)
    return (
        pairs >> 32,
        pairs & (2**32 - 1),
        np.stack([np.ones(len(pairs)), np.sqrt(per_hundred_words)]),
    )


def _normalize_and_fingerprint_examples(
    character_costs: Broadcast, chunks: TextChunks
) -> Iterator[Columns]:
    """Deobfuscate texts and MinHash their five-word shingles to detect near-duplicates, which would inflate stem significance."""
    decoder = Decoder(character_costs.value)
    for labels, texts in chunks:
        words = split_words(texts := decoder.restore(texts))
        shingle_starts = np.flatnonzero(words.room() >= 5)
        fingerprints = ~np.array([zlib.crc32(text) for text in texts], np.uint64)
        np.minimum.at(
            fingerprints,
            bounds_to_row_indices(words.bounds)[shingle_starts],
            hash_windows(words.hashes(), 5)[shingle_starts],
        )
        yield labels, fingerprints, texts


def _count_stems(chunks: TextChunks) -> Iterator[Columns]:
    for labels, texts in chunks:
        row_idx, hashes, _ = _hash_stems(texts)
        unique_idx = np.unique(combine(hashes, row_idx), return_index=True)[1]
        stems, stem_idx, counts = np.unique(
            hashes[unique_idx], return_inverse=True, return_counts=True
        )
        yield stems, counts, np.bincount(
            stem_idx[labels[row_idx[unique_idx]] == 1], minlength=len(stems)
        )


def _emit_feature_entries(known: np.ndarray, chunks: TextChunks) -> Iterator[Columns]:
    for keys, texts in chunks:
        row_idx, stem_idx, values = _extract_sparse_features(texts, known)
        yield keys[row_idx], stem_idx, values[1]
