"""Tests that the data corruption jobs are deterministic and apply the specified rates."""

from collections import Counter

import pytest

from desktriage.operators import corruption
from desktriage.plans import robustness
from desktriage.sources.releases import find_latest_release
from desktriage.sources.tables import read_table
from tests.support import assert_same_rows, read_rows, make_ticket, write_tables

# Reference implementation of each synthetic text noise edit.
EXPECTED_EDITS = {
    "upper": str.upper,
    "bang": "{}!!!".format,
    "emoticon": "{} :-(".format,
    "url": "{} https://help.desk.example/case".format,
    "email": "{} someone@mail.example".format,
    "entities": "{} &quot;&nbsp;&quot;".format,
    "tags": "{} <div><hr></div>".format,
    "ellipsis": lambda text: "...".join(text.split(".", 1)),
    "pad": "  {}  ".format,
    "newline": lambda text: ".\n".join(text.split(". ", 1)),
    "spaces": lambda text: "  ".join(text.split(" ", 2)),
}


def assert_rate(outcomes, rate: float) -> None:
    """Assert that the number of true values is within five standard deviations of the expected count."""
    outcomes = list(outcomes)
    assert sum(outcomes) == pytest.approx(
        rate * len(outcomes), abs=5 * (rate * (1 - rate) * len(outcomes)) ** 0.5
    )


def test_text_noise_matches_recorded_edits(spark, data_dir):
    texts_by_id = {
        row["id"]: row["ticket_text"] for row in read_rows(data_dir, "tickets")
    }
    noisy_df = robustness.inject_text_noise(spark, data_dir)
    for row in noisy_df.collect():
        edits = row.edits.split(",") if row.edits else []
        text = texts_by_id.pop(row.id)
        for edit in edits:
            text = EXPECTED_EDITS[edit](text)
        assert row.noisy_text == text and len(set(edits)) == len(edits) <= 3
    assert not texts_by_id
    repartitioned_df = corruption.add_text_noise(
        read_table(spark, data_dir, "tickets").repartition(3)
    )
    assert_same_rows(repartitioned_df.select(noisy_df.columns), noisy_df)


def test_injected_duplicates_reuse_key_with_content_from_another_ticket(
    spark, tmp_path
):
    tickets = [
        make_ticket(3 * n, "HOT" if n % 10 else f"T{n}", f"text {n}")
        for n in range(5_050)
    ]
    metrics = [
        {"id": n, "ticket_id": row["ticket_id"], "total_orders": n}
        for n, row in enumerate(tickets[:2_500])
    ]
    source_dir = write_tables(
        tmp_path / "in", tickets=tickets, customer_metrics=metrics
    )
    target_dir = str(tmp_path / "out")
    result_df = robustness.inject_duplicate_keys(spark, source_dir, target_dir)
    assert_same_rows(
        result_df.where("NOT appended").drop("appended", "donor_id"),
        read_table(spark, source_dir, "tickets"),
    )

    duplicates = sorted(result_df.where("appended").collect())
    tickets_by_id = {row["id"]: row for row in tickets}
    assert [row.id for row in duplicates] == list(
        range(max(tickets_by_id) + 1, max(tickets_by_id) + 51)
    )
    assert_rate((row.ticket_id == "HOT" for row in duplicates), 0.9)
    for row in duplicates:
        assert row.ticket_text == tickets_by_id[row.donor_id]["ticket_text"]
        assert row.ticket_id != tickets_by_id[row.donor_id]["ticket_id"]

    first_orders = {row["ticket_id"]: row["total_orders"] for row in reversed(metrics)}
    expected = [
        (row.ticket_id, first_orders.get(tickets_by_id[row.donor_id]["ticket_id"]))
        for row in duplicates
    ]
    appended_df = (
        find_latest_release(spark, target_dir)
        .read("customer_metrics")
        .where("id >= 2500")
        .orderBy("id")
    )
    assert appended_df.select("ticket_id", "total_orders").collect() == [
        pair for pair in expected if pair[1] is not None
    ]

    reordered_dir = write_tables(tmp_path / "reordered", tickets=tickets[::-1])
    assert_same_rows(robustness.inject_duplicate_keys(spark, reordered_dir), result_df)


def test_no_duplicates_are_injected_with_single_distinct_key(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, tickets=[make_ticket(n, "ONLY") for n in range(300)]
    )
    assert Counter(
        row.appended
        for row in robustness.inject_duplicate_keys(spark, source_dir).collect()
    ) == {False: 300}
