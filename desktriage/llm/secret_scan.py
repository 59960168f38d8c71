"""Credential detection in text, using known patterns and sliding-window Shannon entropy.

A candidate is a long string of characters commonly used in keys. Unless it matches the allow-list, a window slides
over its runs of each character class. Each class has its own threshold, since a 16-symbol alphabet has a lower maximum
entropy than a 64-symbol one. The whole run is reported if any of its windows reaches the threshold, so padding cannot
hide a key. Each text is scanned independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import (
    sizes_to_bounds,
    build_byte_class_table,
    bounds_to_row_indices,
    concat_ranges,
    split_words,
)
from desktriage.llm.batches import Columns, map_batches, split_batches
from desktriage.llm.corpus import text_bytes
from desktriage.runtime import ensure_min_parallelism

# Sums of count * log2(count) use fixed-point arithmetic so rounding error does not accumulate as the window slides.
_FIXED_POINT_UNIT = 2.0**-32
_WINDOW_BATCH_SIZE = 2**18


class SecretPattern(NamedTuple):
    """A regex for a known secret format. The secret is its last group and must be at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1


class Alphabet(NamedTuple):
    """An ASCII character class and the minimum entropy, in bits, at which a ``window`` of it is considered random."""

    kind: str
    characters: str
    window: int
    min_bits: float


class Finding(NamedTuple):
    """The span of a detected secret, with ``end`` exclusive. ``bits`` is the maximum window entropy, if entropy-based."""

    kind: str
    start: int
    end: int
    bits: float | None = None


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 16),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# About 95% of random strings exactly one window long reach these thresholds, as do nearly all longer ones.
ALPHABETS = (
    Alphabet("base16", "[0-9A-Fa-f]", 24, 3.1),
    Alphabet("base32", "[0-9A-Z]", 20, 3.5),
    Alphabet("base64", "[0-9A-Za-z+/_-]", 24, 4.0),
)

_IDENTIFIER_PATTERN = "(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*[0-9]{0,2}|[A-Z]+|[0-9]+)?"

# Common false positives: identifiers and paths made of words and numbers, UUIDs, placeholders, checksums and data URIs.
ALLOW_LIST = (
    f"{_IDENTIFIER_PATTERN}(?:[+/_-]{_IDENTIFIER_PATTERN})*",
    "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",
    "(?:sha(?:1|256|384|512)-|(?<=sha256:)|(?<=commit )).*",
    "(?<=;base64,).*",
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable pattern- and entropy-based secret scanner.

    An ``allowed`` pattern suppresses entropy candidates that it fully matches, but never a match of a known pattern in
    ``forms``. A pattern finding spans only the secret or, with ``whole_matches``, also the name it is assigned to.
    """

    forms: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS
    alphabets: Sequence[Alphabet] = ALPHABETS
    allowed: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, texts: Sequence[bytes]) -> list[list[Finding]]:
        """Return each text's findings as byte offsets, sorted by start and then by the configured order of kinds."""
        findings = [list(self._known(text)) for text in texts]
        for row_index, finding in self._random(texts):
            findings[row_index].append(finding)
        return [
            sorted(text_findings, key=lambda finding: finding.start)
            for text_findings in findings
        ]

    def _known(self, text: bytes) -> Iterator[Finding]:
        for kind, pattern, min_length in self.forms:
            for match in re.finditer(pattern.encode(), text):
                if len(match[match.re.groups]) >= min_length:
                    yield Finding(
                        kind, *match.span(0 if self.whole_matches else match.re.groups)
                    )

    def _random(self, texts: Sequence[bytes]) -> Iterator[tuple[int, Finding]]:
        """Yield ``(row index, finding)`` for each high-entropy run, labeled with the first alphabet that detects it."""
        words = split_words(texts, self._classes[-1])
        min_window = min((alphabet.window for alphabet in self.alphabets), default=1)
        long_words = np.flatnonzero(words.ends - words.starts >= min_window)
        is_allowed = re.compile("|".join(self.allowed).encode()).fullmatch
        spans = zip(
            words.starts[long_words].tolist(),
            words.ends[long_words].tolist(),
            strict=True,
        )
        spans = [span for span in spans if not is_allowed(words.data, *span)]
        candidates = [words.data[start:end] for start, end in spans]
        seen = set()
        text_starts, candidate_starts = (
            1 + sizes_to_bounds([len(string) + 1 for string in strings])
            for strings in (texts, candidates)
        )
        for alphabet, byte_class in zip(self.alphabets, self._classes, strict=False):
            runs = split_words(candidates, byte_class)
            long_runs = np.flatnonzero(runs.ends - runs.starts >= alphabet.window)
            starts = runs.starts[long_runs]
            sizes = (runs.ends - runs.starts)[long_runs]
            max_entropies = compute_max_entropies(
                np.frombuffer(runs.data, np.uint8)[concat_ranges(starts, sizes)],
                sizes,
                alphabet.window,
            )
            for candidate_index, start, size, entropy in zip(
                bounds_to_row_indices(runs.bounds)[long_runs],
                starts,
                sizes,
                max_entropies,
                strict=True,
            ):
                start += spans[candidate_index][0] - candidate_starts[candidate_index]
                if entropy >= alphabet.min_bits and (start, size) not in seen:
                    seen.add((start, size))
                    row_index = text_starts.searchsorted(start, "right") - 1
                    offset = int(start - text_starts[row_index])
                    yield row_index, Finding(
                        alphabet.kind, offset, offset + int(size), float(entropy)
                    )

    @cached_property
    def _classes(self) -> list[bytes]:
        """The byte lookup table for each alphabet, followed by one for their union."""
        patterns = [alphabet.characters for alphabet in self.alphabets]
        return [
            build_byte_class_table(pattern)
            for pattern in (*patterns, "|".join(patterns))
        ]


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of :class:`Finding`, for every row of ``docs``.

    Offsets are zero-based code points, and spans of different kinds may overlap. Null or empty texts have no findings,
    and long texts are never truncated. Duplicate rows and null IDs are passed through, other columns are ignored, and
    empty input gives empty output.
    """
    scanner = scanner or SecretScanner()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            yield batch["doc_id"], list(
                map(_to_code_point_offsets, texts, scanner.scan(texts))
            )

    texts_df = ensure_min_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    )
    return map_batches(
        texts_df,
        scan_batches,
        "doc_id long, secrets array<struct<kind:string,start:long,end:long,bits:double>>",
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, placeholder: str = "<secret>"
) -> DataFrame:
    """Replace each contiguous span of ``text`` covered by findings with ``placeholder``, keeping all rows and columns.

    Null texts remain null.
    """
    scanner = scanner or SecretScanner()

    def redact_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch([text_array], ["text"]) for text_array in text_arrays
        ):
            texts = batch["text"].to_pylist()
            yield pa.array(
                map(
                    placeholder.encode().join,
                    map(_iter_unredacted_parts, texts, scanner.scan(texts)),
                ),
                pa.binary(),
            )

    redacted_text = F.arrow_udf(redact_batches, "binary")(text_bytes()).cast("string")
    return ensure_min_parallelism(docs).withColumn(
        "text", F.when(F.col("text").isNotNull(), redacted_text)
    )


def compute_window_entropies(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits, of every sliding window of ``width`` bytes.

    The entropy is log2(width) - sum(count * log2(count)) / width. Sliding the window only changes the counts of the
    outgoing and incoming symbols, so each step updates the sum by two deltas, and all steps reduce to two prefix sums.
    """
    if len(symbols) < width:
        return np.empty(0)
    order = np.argsort(symbols, kind="stable")
    keys = symbols[order].astype(np.int64) * (len(symbols) + width) + order
    ranks = np.arange(len(symbols))
    entry_counts = np.empty_like(order)
    exit_counts = np.empty_like(order)
    entry_counts[order] = ranks - keys.searchsorted(keys - width, "right")
    exit_counts[order] = keys.searchsorted(keys + width) - ranks - 1
    counts = np.arange(width + 1)
    deltas = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
    )
    sums = deltas[entry_counts].cumsum()[width - 1 :] - sizes_to_bounds(
        deltas[exit_counts[: len(symbols) - width]]
    )
    return np.log2(width) - sums * _FIXED_POINT_UNIT / width


def compute_max_entropies(
    symbols: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Compute the maximum window entropy of each run concatenated in ``symbols``. Runs must be at least ``width`` long."""
    if not len(sizes):
        return np.empty(0)
    chunks = (
        symbols[offset : offset + _WINDOW_BATCH_SIZE + width - 1]
        for offset in range(0, len(symbols), _WINDOW_BATCH_SIZE)
    )
    entropies = np.concatenate(
        [compute_window_entropies(chunk, width) for chunk in chunks]
    )
    n_windows = sizes - width + 1
    return np.maximum.reduceat(
        entropies[concat_ranges(sizes_to_bounds(sizes)[:-1], n_windows)],
        sizes_to_bounds(n_windows)[:-1],
    ).round(6)


def _to_code_point_offsets(text: bytes, findings: list[Finding]) -> list[tuple]:
    if findings and not text.isascii():
        continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
        return [
            (
                kind,
                *(
                    offset - continuation_offsets.searchsorted(offset)
                    for offset in span
                ),
                bits,
            )
            for kind, *span, bits in findings
        ]
    return list(map(tuple, findings))


def _iter_unredacted_parts(text: bytes, findings: list[Finding]) -> Iterator[bytes]:
    """Yield the parts of ``text`` before, between and after the spans covered by its findings."""
    covered_end = None
    for _, start, end, _ in findings:
        if covered_end is None or start > covered_end:
            yield text[covered_end:start]
        covered_end = max(covered_end or 0, end)
    yield text[covered_end:]
