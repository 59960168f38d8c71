"""Test that sequence packing round-trips every token and that first fit matches a linear scan of the bins."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from desktriage.llm import tokens
from desktriage.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_documents,
    pack_pieces,
)
from desktriage.runtime import create_local_df
from tests.llm.support import (
    expected_texts_by_id,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

# Synthetic text with edge cases for word-by-word encoding.
EDGE_CASE_TEXT = "It's <|endoftext|>. a., b?! c\x01 \x01 d\u00a0e. J\u030c f\x1cg 1. 'S \u0301x é. ΟΣ. ..."


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 20)) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_all_tokens(spark, name, by_word):
    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        EDGE_CASE_TEXT,
        "a " * 127,
        "a " * 128,
        *(generate_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    pieces_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(name), 2, 128, by_word
    ).checkpoint()
    sequences = collect_by_id(
        assemble_sequences(pieces_df, 128, pad_id=7),
        "n_tokens",
        "n_padding",
        "ids",
        key="sequence_id",
    )

    actual = {}
    for piece in sorted(pieces_df.collect()):
        ids = actual.setdefault(piece.doc_id, [])
        assert piece.start == len(ids)
        ids += np.frombuffer(sequences[piece.sequence_id][2], "<u4")[piece.offset :][
            : piece.length
        ].tolist()
    expected = {
        doc_id: encode_reference_ids(tokenizer, text.decode())
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    assert actual == {doc_id: [*ids, 2] for doc_id, ids in expected.items()}
    for n_tokens, n_padding, ids in sequences.values():
        assert n_padding == (0 if n_tokens.bit_count() == 1 else 128 - n_tokens)
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [7] * n_padding
    total_tokens = sum(n_tokens for n_tokens, _, _ in sequences.values())
    assert total_tokens == sum(map(len, actual.values())) > 126 * len(sequences)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_SLOTS", 16)
    monkeypatch.setattr(tokens, "_MEMORY_IDS", 500)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encode = tokens._WordEncoder(tokenizer)
    for text in [
        *(generate_text(rng, 80) for _ in range(20)),
        EDGE_CASE_TEXT,
        "",
        EDGE_CASE_TEXT,
    ]:
        assert encode([text.encode()])[0].tolist() == encode_reference_ids(
            tokenizer, text
        )


def test_groups_use_disjoint_sequences_and_ignore_input_order(spark):
    rows = [(doc_id, 0, 1 + doc_id % 3, -1) for doc_id in range(300)]
    pieces_df = create_local_df(
        spark, rows, "doc_id long, start long, length long, offset long"
    )
    packed_df = pack_pieces(pieces_df, 8, groups=5)
    assert sorted(packed_df.collect()) == sorted(
        pack_pieces(pieces_df.repartition(4), 8, groups=5).collect()
    )
    assert (
        max(
            total
            for _, total in packed_df.groupBy("sequence_id").sum("length").collect()
        )
        == 8
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        pack_documents(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )
