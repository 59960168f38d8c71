"""Test near-duplicate detection and line deduplication against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from desktriage.llm import line_dedup, near_dedup
from desktriage.llm.arrays import sizes_to_bounds, mix64
from desktriage.llm.cells import (
    assign_cross_block_cells,
    with_block_counts,
    assign_intra_block_cells,
)
from desktriage.llm.components import connected_components
from desktriage.llm.near_dedup import compute_collision_threshold, near_duplicates
from desktriage.llm.prefix_lists import build_line_sketches, build_posting_lists
from tests.llm.support import (
    expected_texts_by_id,
    collect_by_id,
    documents,
    apply_random_edits,
    is_similar,
    make_edge_case_documents,
    generate_text,
    compute_shingle_components,
)


def test_near_duplicate_components_match_pairwise_reference(spark):
    rng = random.Random(10)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    threshold_texts = [" ".join(f"t{n}" for n in range(size)) for size in (53, 43, 34)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(2, 6)) for _ in range(90)),
        *[base_text] * 30,
        *edit_chain,
        *threshold_texts,
    ]
    texts += [
        *(generate_text(rng, rng.randrange(1, 80)) for _ in range(40)),
        "Two words",
        "two\nWORDS",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]

    result_df = near_duplicates(documents(spark, rows), shingle=4, block_size=8)
    expected = compute_shingle_components(expected_texts_by_id(rows), 4)
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected
    assert collect_by_id(result_df, "kept") == {
        doc_id: doc_id == component for doc_id, (_, component) in expected.items()
    }


def test_shuffle_volume_scales_linearly_for_variants_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(12)
    original_confirmed_links = near_dedup._confirmed_links
    shuffled_bytes = []
    template = " ".join(f"w{n}" for n in range(300))

    def confirmed_links_spy(sets_df, link, cells_df):
        shuffled_bytes[-1] += (
            cells_df.select("doc_id")
            .join(sets_df, "doc_id")
            .selectExpr("sum(length(set))")
            .first()[0]
            or 0
        )
        return original_confirmed_links(sets_df, link, cells_df)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    for n_docs in (300, 600):
        rows = [
            (doc_id, apply_random_edits(rng, template, 8)) for doc_id in range(n_docs)
        ]
        shuffled_bytes.append(0)
        result_df = near_duplicates(documents(spark, rows), shingle=4, block_size=64)
        assert collect_by_id(
            result_df, "n_shingles", "component_id"
        ) == compute_shingle_components(expected_texts_by_id(rows), 4)
        assert shuffled_bytes[-1] < 1.3 * n_docs * 297 * 8


def test_collision_threshold_is_derived_from_false_negative_rate():
    assert compute_collision_threshold(4, 0.5, 1 / 16) == 1
    assert compute_collision_threshold(4, 0.5, 5 / 16) == 2
    assert compute_collision_threshold(128, 1.0, 1e-7) == 128
    with pytest.raises(ValueError, match="coordinates"):
        compute_collision_threshold(4, 0.5, 0.01)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
    ]
    actual = collect_by_id(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "component",
        key="node",
    )
    assert actual == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )


def test_partitions_large_neighbourhood_into_small_cells_at_linear_cost(spark):
    members_df = with_block_counts(
        spark.range(5000).selectExpr("0L as anchor", "id", "10 as size"), ["id"], 100
    )
    flagged_df = members_df.selectExpr("*", "id % 1000 = 7 as is_open")
    for cells_df in assign_intra_block_cells(
        members_df, ["id"]
    ), assign_cross_block_cells(flagged_df, ["id"], 100):
        sizes = [
            row["count"]
            for row in cells_df.groupBy("probe_block", "block").count().collect()
        ]
        assert max(sizes) < 150 and 5000 <= sum(sizes) < 5300


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_removes_line_iff_similar_to_earlier_line(spark, similarity):
    rng = random.Random(5)
    base_lines = [generate_text(rng, size) for size in (1, 2, 4, 5, 9, 10, 20, 45, 300)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(500)
    ]
    lines += [
        apply_random_edits(rng, base_lines[6], rng.randrange(1, 4)) for _ in range(150)
    ]
    lines += [
        generate_text(rng, rng.randrange(1, 12), vocabulary=14) for _ in range(400)
    ]
    lines += [
        " ".join(f"w{n}" for n in rng.sample(range(200), rng.randrange(120, 185)))
        for _ in range(80)
    ]
    lines += [
        *["", " \r"] * 20,
        base_lines[4].upper(),
        "p q r s",
        "s r q p t",
        "p q r s t u v",
    ]
    rng.shuffle(lines)
    rows = [
        *enumerate(
            "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
        ),
        *make_edge_case_documents(rng),
    ]

    expected, seen_word_sets = {}, set()
    for doc_id, text in expected_texts_by_id(rows).items():
        retained_lines = []
        for line in text.split(b"\n"):
            words = frozenset(line.lower().split())
            retained_lines += [line] * (
                not any(is_similar(words, seen, similarity) for seen in seen_word_sets)
            )
            seen_word_sets.add(words)
        n_lines = text.count(b"\n") + 1
        expected[doc_id] = (
            b"\n".join(retained_lines).decode(),
            n_lines,
            n_lines - len(retained_lines),
        )
    expected |= {doc_id: (None, 0, 0) for doc_id, text in rows if text is None}
    result_df = line_dedup.dedup_lines(
        documents(spark, rows), similarity, block_size=8, list_size=40
    )
    assert collect_by_id(result_df, "text", "n_lines", "n_removed") == expected


def test_posting_list_size_is_bounded_for_small_vocabulary(spark):
    rng = random.Random(6)
    min_similarity = Fraction(4, 5)
    random_sets = [sorted(rng.sample(range(1, 150), 10)) for _ in range(1000)]
    near_duplicate_sets = [[1000 + n, *range(200, 209)] for n in range(300)]
    word_sets = [
        *random_sets,
        *([2000 + n, *words[1:]] for n, words in enumerate(random_sets[:100])),
        *near_duplicate_sets,
    ]
    sizes = np.array([len(words) for words in word_sets])
    sketches = build_line_sketches(
        mix64(np.concatenate(word_sets).astype(np.uint64)),
        sizes_to_bounds(sizes)[:-1],
        sizes,
        min_similarity,
    )
    table = pa.table(
        [np.arange(len(word_sets)), 0 * sizes, *sketches],
        ["doc_id", "line", "size", "bitmap", "prefix"],
    )
    assert (
        max(Counter(word for words in random_sets for word in words[:3]).values()) > 60
    )

    partitioner, packets_df = build_posting_lists(
        spark.createDataFrame(table).repartition(3), min_similarity, list_size=30
    )
    postings = np.frombuffer(
        b"".join(row.records for row in packets_df.collect()), partitioner.layout
    )
    assert max(Counter(postings["list"][postings["rest"] > 0].tolist()).values()) <= 60
    assert set(postings["doc_id"][postings["rest"] < 0].tolist()) >= set(
        range(1100, 1400)
    )
    list_keys_by_doc = defaultdict(set)
    for doc_id, key in postings[["doc_id", "list"]].tolist():
        list_keys_by_doc[doc_id].add(key)
    for (left_id, left), (right_id, right) in combinations(
        enumerate(map(set, word_sets)), 2
    ):
        assert list_keys_by_doc[left_id] & list_keys_by_doc[right_id] or not is_similar(
            left, right
        )


def test_prunes_candidates_for_short_lines_with_small_vocabulary(spark, monkeypatch):
    rng = np.random.default_rng(8)
    original_map_groups = line_dedup.map_groups
    cell_row_counts = []
    words = rng.integers(40, size=(8_000, 12))
    multi_hot = (words[..., None] == np.arange(40)).any(axis=1).astype(np.float32)
    sizes = multi_hot.sum(axis=1)
    expected = {
        n: int((9 * (multi_hot[:n] @ multi_hot[n]) >= 4 * (sizes[:n] + sizes[n])).any())
        for n in range(len(words))
    }

    def map_groups_spy(cells_df, *args):
        cell_row_counts.append(cells_df.count())
        return original_map_groups(cells_df, *args)

    monkeypatch.setattr(line_dedup, "map_groups", map_groups_spy)
    rows = list(enumerate(" ".join(f"w{word}" for word in line) for line in words))
    assert (
        collect_by_id(line_dedup.dedup_lines(documents(spark, rows)), "n_removed")
        == expected
    )
    assert 0 < sum(cell_row_counts) < len(rows)


@pytest.mark.parametrize("operator", [near_duplicates, line_dedup.dedup_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
