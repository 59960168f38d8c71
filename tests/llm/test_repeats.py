"""Test suffix-array and recompression deduplication against brute-force window counting."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from desktriage.llm.arrays import mix64
from desktriage.llm.recompression import select_interior_symbols, remove_repeated_words
from desktriage.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    expected_texts_by_id,
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    remove_spans,
    generate_text,
    find_repeated_spans,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    passage = generate_text(rng, 120)
    base_text = generate_text(rng, 400)
    words = passage.split()
    texts = [
        base_text,
        base_text,
        *(apply_random_edits(rng, base_text, n_edits) for n_edits in range(1, 12)),
    ]
    for size in range(170, 215, 2):
        shared_text = generate_text(rng, 80)[:size]
        texts += [
            shared_text + generate_text(rng, size % 5),
            f"{generate_text(rng, 9)}#{shared_text}",
        ]
    for size in (34, 35, 36):
        shared_text = generate_text(rng, size)
        texts += [f"before {shared_text} after", shared_text.replace(" ", "\n\t")]
    texts += [
        f"{generate_text(rng, 5)} {' '.join(words[rng.randrange(40) : rng.randrange(60, 120)])} {n}"
        for n in range(60)
    ]
    texts += [
        "q" * 200,
        "z" * 201,
        "ab " * 300,
        "y " * 35,
        "w " * 36,
        "u v " * 18 + "u",
        "\0" * 500,
    ]
    texts += [
        f"{(repeated_text := generate_text(rng, 70))} {generate_text(rng, 50)} {repeated_text}",
        " ".join(rng.choices("01", k=3000)),
    ]
    texts += [(full_text := generate_text(rng, 44))[:150], full_text[150:], full_text]
    return [*enumerate(texts), *make_edge_case_documents(rng)]


def pairs(spans):
    return [(span["start"], span["stop"]) for span in spans]


@pytest.mark.parametrize("length", [200, 24])
def test_removes_only_repeated_byte_spans(spark, rows, length):
    texts = expected_texts_by_id(rows)
    expected = find_repeated_spans(texts, length)
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, rows), length),
        "n_bytes",
        "spans",
        "kept",
    )
    assert {
        doc_id: pairs(spans) for doc_id, (_, spans, _) in actual.items()
    } == expected
    for doc_id, (n_bytes, _, retained_bytes) in actual.items():
        assert (n_bytes, retained_bytes) == (
            len(texts[doc_id]),
            bytes(remove_spans(texts[doc_id], expected[doc_id])),
        )


@pytest.mark.parametrize("window", [35, 3])
def test_removes_only_repeated_word_spans(spark, rows, window):
    words = {
        doc_id: tuple(text.split())
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    expected = find_repeated_spans(words, window)
    actual = collect_by_id(
        remove_repeated_words(documents(spark, rows), window),
        "n_words",
        "spans",
        "text",
    )
    assert {
        doc_id: pairs(spans) for doc_id, (_, spans, _) in actual.items()
    } == expected
    for doc_id, (n_words, _, text) in actual.items():
        assert (n_words, text.encode()) == (
            len(words[doc_id]),
            b" ".join(remove_spans(words[doc_id], expected[doc_id])),
        )


@settings(max_examples=200, deadline=None)
@given(
    *(st.lists(st.integers(1, 3), min_size=size, max_size=35) for size in (35, 0, 0))
)
def test_window_symbol_is_independent_of_context(passage, prefix, suffix):
    def get_window_symbol(words, window_start):
        symbols, starts = select_interior_symbols(
            mix64(np.array(words, np.uint64)), np.array([window_start]), 35
        )
        return symbols[0], starts[0] - window_start

    assert get_window_symbol(passage, 0) == get_window_symbol(
        prefix + passage + suffix, len(prefix)
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_rejects_invalid_width(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="must be from"):
        operator(documents(spark, []), 0)
