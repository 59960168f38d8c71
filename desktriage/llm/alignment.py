"""Align the output of two tokenizers, A and B, using a galloping search along diagonals.

Byte offsets where both tokenizers end a token split the text into alignment groups. Most groups are one-to-one, and
within a run of such groups the two arrays of end offsets are equal up to a constant index shift. The search skips
these runs by comparing the arrays at that shift, doubling the probe size each time. On a mismatch, the lagging side
advances until the end offsets agree again, which resolves one multi-token group and gives the new shift.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise, starmap
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.arrays import sizes_to_bounds, concat_ranges
from desktriage.llm.batches import (
    Columns,
    TextChunks,
    to_list_column,
    map_texts,
    pack_binary_column,
    split_batches,
    unpack_binary_column,
)
from desktriage.llm.corpus import prepare_texts
from desktriage.llm.scratch import store
from desktriage.llm.vocabularies import PairEncoder

ID_BITS = 21

_SIDE_COLUMNS = ("n_a", "a_ids", "a_closes"), ("n_b", "b_ids", "b_closes")
_TOKENS_PER_LANE = 48
_INITIAL_PROBE_SIZE = 4


class AlignedTokens(NamedTuple):
    """One tokenizer's output for a batch: token ``ids``, end-of-group flags (``closes``) and per-text ``bounds``."""

    ids: np.ndarray
    closes: np.ndarray
    bounds: np.ndarray

    def group_bounds(self) -> np.ndarray:
        """Return the start offset of each group, followed by the end offset of the last."""
        return np.append(0, np.flatnonzero(self.closes) + 1)


def align_tokens(
    docs: DataFrame, a_file: str, b_file: str, by_word: bool = True
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers, then align and materialize the tokens.

    Each file is a byte-level tokenizer in JSON or a SentencePiece model; see :class:`PairEncoder` for ``by_word``.
    Returns ``doc_id``, ``n_groups``, the columns ``n_a``, ``a_ids`` and ``a_closes`` for A, and their equivalents for
    B. IDs are packed as little-endian uint16, or uint32 for larger vocabularies, and a bitmap marks the last token of
    each group. Use :func:`token_groups` to unpack them. Texts that are null, empty or do not round-trip byte for byte
    have no tokens. See :mod:`desktriage.llm` for other edge cases.
    """
    definitions = [Path(file).read_bytes() for file in (a_file, b_file)]
    if max(map(len, PairEncoder(definitions, by_word).token_sizes)) > 2**ID_BITS:
        raise ValueError(f"A vocabulary may have at most {2**ID_BITS:,} ids.")
    align = partial(
        _align_chunks, docs.sparkSession.sparkContext.broadcast(definitions), by_word
    )
    side_schema = ", ".join(
        f"n_{side} long, {side}_ids binary, {side}_closes binary" for side in "ab"
    )
    return store(
        map_texts(
            prepare_texts(docs), align, f"doc_id long, n_groups long, {side_schema}"
        ),
        "alignment",
    )


def token_groups() -> Column:
    """Unpack an :func:`align_tokens` row into an ordered array of groups, each with token IDs ``a`` and ``b``."""

    def build_groups(a: AlignedTokens, b: AlignedTokens) -> pa.Array:
        grouped_ids = [
            to_list_column(side.ids.astype(np.int32), side.group_bounds())
            for side in (a, b)
        ]
        return to_list_column(
            pa.StructArray.from_arrays(grouped_ids, ["a", "b"]),
            a.group_bounds().searchsorted(a.bounds),
        )

    return map_alignments(build_groups, "array<struct<a:array<int>,b:array<int>>>")


def groups_sha256() -> Column:
    """Return the SHA-256 of a row's groups serialized as ``a1,a2|b1;a3|b2,b3``, or an empty string if it has none."""
    return map_alignments(partial(_compute_group_digests, []), "string")


def map_alignments(
    func: Callable[[AlignedTokens, AlignedTokens], pa.Array], result_type: str
) -> Column:
    """Compute one value per :func:`align_tokens` row by applying ``func`` to both sides of each small batch."""

    def map_alignments_udf(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from starmap(
            func, iter_alignments(map(pa.RecordBatch.from_struct_array, struct_arrays))
        )

    return F.arrow_udf(map_alignments_udf, result_type)(
        F.struct(*_SIDE_COLUMNS[0], *_SIDE_COLUMNS[1])
    )


def iter_alignments(batches: Iterable[pa.RecordBatch]) -> Iterator[list[AlignedTokens]]:
    """Yield the unpacked A and B tokens for each small batch of :func:`align_tokens` rows."""
    return (
        [_unpack_tokens(*batch.select(side).columns) for side in _SIDE_COLUMNS]
        for batch in split_batches(batches, column="a_ids")
    )


def find_closing_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the last token of each group, given ascending token end offsets. Both arrays must end at the same offset.

    A sequential scan would need a Python iteration per multi-token group. To vectorize it, the arrays are split into
    short lanes at shared end offsets, and all lanes advance in lockstep: ``i`` and ``j`` index each lane's next
    tokens, and ``j - i`` is its shift.
    """
    a_closes = np.ones(len(a_ends), bool)
    b_closes = np.ones(len(b_ends), bool)
    i = np.arange(_TOKENS_PER_LANE, len(a_ends), _TOKENS_PER_LANE)
    j = b_ends.searchsorted(a_ends[i - 1]) + 1
    is_shared_end = a_ends[i - 1] == b_ends[j - 1]
    i = np.append(0, i[is_shared_end])
    j = np.append(0, j[is_shared_end])
    stop = np.append(i[1:], len(a_ends))
    probe_size = np.full(len(i), _INITIAL_PROBE_SIZE)
    while len(active := np.flatnonzero(i < stop)):
        i, j, stop, probe_size = (
            i[active],
            j[active],
            stop[active],
            np.minimum(probe_size, stop - i)[active],
        )
        offsets = concat_ranges(0, probe_size)
        probe_starts = sizes_to_bounds(probe_size)[:-1]
        is_match = a_ends[i.repeat(probe_size) + offsets] == b_ends.take(
            j.repeat(probe_size) + offsets, mode="clip"
        )
        run_length = np.minimum(
            np.minimum.reduceat(np.where(is_match, len(a_ends), offsets), probe_starts),
            probe_size,
        )
        i = i + run_length
        j = j + run_length
        misaligned = np.flatnonzero(run_length < probe_size)
        probe_size = np.where(
            run_length < probe_size, _INITIAL_PROBE_SIZE, 2 * probe_size
        )
        while len(misaligned):
            delta = a_ends[i[misaligned]] - b_ends[j[misaligned]]
            for closes, cursor, lagging in (
                (a_closes, i, misaligned[delta < 0]),
                (b_closes, j, misaligned[delta > 0]),
            ):
                closes[cursor[lagging]] = False
                cursor[lagging] += 1
            misaligned = misaligned[delta != 0]
    return a_closes, b_closes


def _align_chunks(
    definitions: Broadcast, by_word: bool, chunks: TextChunks
) -> Iterator[Columns]:
    encoder = None
    for doc_ids, texts in chunks:
        encoder = encoder or PairEncoder(definitions.value, by_word)
        sides = list(zip(encoder(texts), encoder.token_sizes, strict=True))
        closes_by_side = find_closing_tokens(
            *(sizes[ids].cumsum() for (ids, _), sizes in sides)
        )
        columns = []
        for ((ids, bounds), sizes), closes in zip(sides, closes_by_side, strict=True):
            closes_by_doc = [
                closes[start:stop] for start, stop in pairwise(bounds.tolist())
            ]
            downcast_ids = ids.astype("<u2" if len(sizes) <= 2**16 else "<u4")
            columns += (
                np.diff(bounds),
                pack_binary_column(downcast_ids, bounds),
                [np.packbits(bits).tobytes() for bits in closes_by_doc],
            )
        yield doc_ids, list(map(np.count_nonzero, closes_by_doc)), *columns


def _unpack_tokens(counts: pa.Array, ids: pa.Array, closes: pa.Array) -> AlignedTokens:
    counts, id_bytes, (bits, byte_bounds) = (
        counts.to_numpy(),
        unpack_binary_column(ids, np.uint8)[0],
        unpack_binary_column(closes, np.uint8),
    )
    token_ids = id_bytes.view("<u2" if len(id_bytes) == 2 * counts.sum() else "<u4")
    return AlignedTokens(
        token_ids,
        np.unpackbits(bits).view(bool)[concat_ranges(8 * byte_bounds[:-1], counts)],
        sizes_to_bounds(counts),
    )


def _compute_group_digests(
    decimals: list[np.ndarray], a: AlignedTokens, b: AlignedTokens
) -> pa.Array:
    """Hash each text's groups, serializing each token as 8 bytes: digits, NUL padding (later removed), delimiter."""
    max_id = int(max(a.ids.max(initial=0), b.ids.max(initial=0)))
    if not decimals or max_id >= len(decimals[0]):
        decimals[:] = [np.arange(2 ** max_id.bit_length()).astype("S8").view("<u8")]
    slots = np.empty(len(a.ids) + len(b.ids), "<u8")
    a_bounds = a.group_bounds()
    b_bounds = b.group_bounds()
    for side, bounds, other_offsets, terminator in (
        (a, a_bounds, b_bounds[:-1], "|"),
        (b, b_bounds, a_bounds[1:], ";"),
    ):
        delimiters = np.array([ord(",") << 56, ord(terminator) << 56], "<u8").take(
            side.closes.view(np.uint8)
        )
        slots[np.arange(len(side.ids)) + other_offsets.repeat(np.diff(bounds))] = (
            decimals[0].take(side.ids) | delimiters
        )
    serialized = (
        slots[start:stop].tobytes().translate(None, b"\0")
        for start, stop in pairwise(a.bounds + b.bounds)
    )
    return pa.array(
        [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in serialized],
        pa.string(),
    )
