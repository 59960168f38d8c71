"""End-to-end pipeline tests on the sample corpus with injected synthetic and edge-case documents."""

import random

import corpus_pipeline
from desktriage.llm.scratch import store
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import read_rows


def test_each_stage_drops_only_expected_documents(spark, larger_sample_dir):
    rng = random.Random(11)
    clean_text = generate_text(rng, 200)
    lines = [generate_text(rng, 30) for _ in range(3)]
    # Rewrap the text so that no line is similar to the original but the shingles are identical.
    rewrapped_text = "\n".join(
        " ".join(clean_text.split()[start : start + 20]) for start in range(0, 200, 20)
    )
    injected_docs = {
        5001: clean_text,
        5002: f"{generate_text(rng, 40)} you 1d10t, m o r o n and looooser",
        5003: f"{lines[0]}\n{lines[1]}",
        5004: f"{lines[0]} again\n\n{lines[2]}",
        5005: lines[1],
        5006: f"{rewrapped_text} more",
        5007: f"{generate_text(rng, 90)} {read_rows(larger_sample_dir, 'benchmark')[0]['text']}",
    }
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(larger_sample_dir, "documents")
    ]
    docs_df = documents(
        spark, [*rows, *injected_docs.items(), *make_edge_case_documents(rng)]
    ).selectExpr("*", "0L AS n_chars")

    columns = docs_df.columns
    remaining_ids = {*injected_docs, -5, -3, -2, 9001, 2**62}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, larger_sample_dir), name)
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage[name], remaining_ids = remaining_ids - set(
            rows_by_id
        ), remaining_ids & set(rows_by_id)
        assert name == "packing" or docs_df.columns == columns
        if name == "decontamination":
            assert (rows_by_id[5004].text, rows_by_id[5004].n_chars) == (
                f"\n{lines[2]}",
                len(lines[2]) + 1,
            )
            assert rows_by_id[5001].text == clean_text and docs_df.count() == len(
                rows_by_id
            ) > 0.7 * len(rows)
    assert dropped_by_stage == {
        "toxicity": {5002},
        "line_dedup": {5005},
        "near_dedup": {5006},
        "decontamination": {5007},
        "packing": set(),
    }


def test_line_dedup_does_not_add_columns(spark):
    docs_df = documents(spark, [(1, "same\nsame")]).select("doc_id", "text")
    assert corpus_pipeline.remove_repeated_lines(spark, docs_df, "").collect() == [
        (1, "same")
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
