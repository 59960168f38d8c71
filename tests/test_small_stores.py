"""Tests for datasets too small to have a vocabulary, a validation split or any tickets."""

import pytest

from desktriage.plans import features, features_sql
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, run_sql, make_ticket, write_tables


@pytest.fixture(scope="module")
def empty_store(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def wordless_store(tmp_path_factory):
    tickets = [
        make_ticket(1, "A", "x"),
        make_ticket(2, "B", "y"),
        make_ticket(3, "ODD-twice", "z", department="returns"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("wordless"), **(EDGE_CASE_ROWS | {"tickets": tickets})
    )


def test_featurizes_new_tickets_without_vocabulary_or_medians(spark, wordless_store):
    expected = run_sql(features_sql.FEATURIZE_NEW_TICKETS, wordless_store)
    assert_same_rows(features.featurize_new_tickets(spark, wordless_store), expected)
