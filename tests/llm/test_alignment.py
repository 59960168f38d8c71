"""Test token alignment against full-text offset intersection, and link counts against brute-force enumeration."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from desktriage.llm.alignment import find_closing_tokens
from tests.llm.support import documents

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x00\x1c\x85\xa0\u2003\u3000▁'.=7éß😀語«",
    "the",
    "s",
    "мир",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


def compute_reference_scores(groups_by_doc: dict) -> dict[int, tuple[int, int, int]]:
    links_by_doc = {
        doc_id: Counter((x, y) for a, b in groups for x in a for y in b)
        for doc_id, groups in groups_by_doc.items()
    }
    doc_freqs = Counter(pair for links in links_by_doc.values() for pair in links)
    max_doc_freqs = Counter()
    for (x, _), count in doc_freqs.items():
        max_doc_freqs[x] = max(max_doc_freqs[x], count)
    return {
        doc_id: (
            sum(links.values()),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(occurrences * doc_freqs[pair] for pair, occurrences in links.items()),
        )
        for doc_id, links in links_by_doc.items()
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 1, 5, 2_000]),
    st.sampled_from([0, 0.01, 0.3, 1]),
)
def test_closing_tokens_match_shared_end_offsets(seed, size, mismatch_rate):
    rng = np.random.default_rng(seed)
    a_end_mask = rng.random(size) < 0.5
    b_end_mask = a_end_mask ^ (rng.random(size) < mismatch_rate)
    a_end_mask[-1:] = b_end_mask[-1:] = True
    a_closes, b_closes = find_closing_tokens(
        np.flatnonzero(a_end_mask) + 1, np.flatnonzero(b_end_mask) + 1
    )
    assert (a_closes.tolist(), b_closes.tolist()) == (
        b_end_mask[a_end_mask].tolist(),
        a_end_mask[b_end_mask].tolist(),
    )
