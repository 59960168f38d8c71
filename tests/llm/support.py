"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMN_NAMES = "row size count anchor line lines words first label kept group hash novel score start key id".split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate a text of random words with a skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(random.Random(word_id).choices("abcdefghinorstuéß", k=2 + word_id % 9))
        for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, extreme and null ids, and duplicates."""
    duplicate_text = generate_text(rng, 60)
    return [
        (-5, None),
        (-4, None),
        (-3, ""),
        (-2, " \t\n "),
        (-1, "One"),
        (2**62, generate_text(rng, 90_000)),
        (-(2**62), "Ünï cödé \x00 😀\r\n"),
        (None, duplicate_text),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9002, "a"),
        (9002, "b"),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame of ``(doc_id, text)`` rows, plus null columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    conflicting_columns = {
        name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(
        num_partitions
    )


def write_documents(data_dir, texts) -> str:
    """Write the texts to ``documents.parquet`` with ids starting at 0 and return the data directory."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir)


def expected_texts_by_id(rows) -> dict[int, bytes]:
    """Return the encoded text for each non-null id, sorted by id. Duplicate ids keep the bytewise greatest text."""
    return dict(
        sorted(
            (doc_id, (text or "").encode())
            for doc_id, text in rows
            if doc_id is not None
        )
    )


def collect_by_id(df, *columns: str, key: str = "doc_id") -> dict:
    rows = df.select(key, *columns).toArrow().to_pylist()
    values_by_key = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def is_similar(left: set, right: set, threshold: float = 0.8) -> bool:
    overlap = len(left & right)
    return bool(left) and 100 * overlap >= round(100 * threshold) * (
        len(left) + len(right) - overlap
    )


def find_repeated_spans(
    sequences: dict, width: int
) -> dict[int, list[tuple[int, int]]]:
    """Count every window and return each document's merged spans of windows that occur more than once."""
    counts = Counter(
        items[start : start + width]
        for items in sequences.values()
        for start in range(len(items) - width + 1)
    )
    spans = {doc_id: [] for doc_id in sequences}
    for doc_id, items in sequences.items():
        for start in range(len(items) - width + 1):
            if counts[items[start : start + width]] > 1:
                extends_previous = spans[doc_id] and spans[doc_id][-1][1] >= start
                spans[doc_id].append(
                    (
                        spans[doc_id].pop()[0] if extends_previous else start,
                        start + width,
                    )
                )
    return spans


def remove_spans(items, spans) -> list:
    removed_indices = {index for start, stop in spans for index in range(start, stop)}
    return [item for index, item in enumerate(items) if index not in removed_indices]


def compute_shingle_components(
    texts: dict[int, bytes], width: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component by comparing all pairs of similar size."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = tuple(text.lower().split())
        shingle_sets[doc_id] = {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            passes_size_filter = 4 * len(left) <= 5 * len(right) <= 5 * len(left)
            if (
                passes_size_filter
                and components[left_id] != components[right_id]
                and is_similar(left, right)
            ):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }


def find_benchmark_hits(
    texts: dict[int, bytes], benchmark_items, ngram_size: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, matched word count and matched item ids by looking up every n-gram."""

    def tokenize(text: bytes) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))

    ngrams = sorted(
        (words[start : start + ngram_size], str(item_id))
        for item_id, text in benchmark_items
        if (words := tokenize((text or "").encode()))
        for start in range(max(len(words) - ngram_size + 1, 1))
    )
    items_by_ngram = {
        words: {item for _, item in group}
        for words, group in groupby(ngrams, lambda entry: entry[0])
    }
    hits, sizes = {}, set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words, matched_positions, matched_items = tokenize(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_items |= items_by_ngram[words[start : start + size]]
        hits[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items - {"None"}),
        )
    return hits
