"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from desktriage.llm import deobfuscation
from desktriage.llm.deobfuscation import Decoder, fit_character_model
from desktriage.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

INSULTS = ["idiot", "moron", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)

    def make_text(toxic: bool) -> str:
        words = [
            *generate_text(rng, 60).split(),
            "good",
            str(rng.randrange(3000)),
            *rng.sample(INSULTS, 2 * toxic),
        ]
        return " ".join(rng.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(toxic)) for doc_id, toxic in labels),
            *make_edge_case_documents(rng),
        ],
    )
    edge_case_labels = [(None, 1), (1, None), (0, 0), (-5, 0), (9001, 0), (10**9, 1)]
    return fit_toxicity_model(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, "doc_id long, toxic int"),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t, go", "You idiot, go"),
        ("$tup!d l0ser", "stupid loser"),
        ("so stuuuuupid and idiiot", "so stupid and idiot"),
        ("the m o r o n. Then", "the moron. Then"),
        ("l.o.s.e.r", "loser"),
        ("w 0 r t h l 3 s s", "worthless"),
        ("stu.pid", "stupid"),
        ("id-iot", "idiot"),
        ("good st upid lo ser", "good stupid loser"),
        ("i..d..i..o..t", "idiot"),
        ("i. d. i. o. t", "idiot"),
        ("i - d - i - o - t", "idiot"),
        ("m  o  r  o  n", "moron"),
        ("m\to\tr\to\tn", "moron"),
        ("m.o r.o n", "moron"),
        ("idio+", "idiot"),
        ("idio7", "idiot"),
        ("! d ! o +", "idiot"),
        ("m\no\nr\no\nn", "m\no\nr\no\nn"),
        ("3.5 for $100 -- on 2024-01-05", "3.5 for $100 -- on 2024-01-05"),
        ("Good in 2024, good!", "Good in 2024, good!"),
        ("", ""),
    ],
)
def test_restores_only_obfuscated_words(model, written, meant):
    assert Decoder(model.character_costs).restore([b"x", written.encode(), b"y"]) == [
        b"x",
        meant.encode(),
        b"y",
    ]


@pytest.mark.parametrize(
    "written",
    ["stupid-idiot", "moron/loser", "good...idiot", *(f"{word}!" for word in INSULTS)],
)
def test_preserves_plain_insults_next_to_punctuation(model, written):
    (restored,) = Decoder(model.character_costs).restore([written.encode()])
    assert re.findall("[a-z]+", restored.decode()) == re.findall("[a-z]+", written)


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("iotd10*7.- ", max_size=6))
def test_viterbi_finds_minimum_cost_path(model, middle):
    span, min_costs = f"s{middle}t".encode(), {}
    for path in product(*deobfuscation._build_lattice(span)):
        candidate = b"".join(segment for segment, _ in path)
        symbols = np.frombuffer(
            (b"e. %s " % candidate).translate(deobfuscation._SYMBOL_TABLE), np.uint8
        )
        cost = (
            sum(edit_cost for _, edit_cost in path)
            + model.character_costs[deobfuscation._encode_ngrams(symbols)].sum()
        )
        min_costs[candidate] = min(cost, min_costs.get(candidate, np.inf))
    assert min_costs[Decoder(model.character_costs).decode(span)] == pytest.approx(
        min(min_costs.values()), abs=1e-3
    )


def test_joins_dotted_letters_even_when_single_letters_are_common(spark):
    texts_df = spark.createDataFrame(
        [(1, b"i d i o t " * 500 + b"idiot " * 5)], "id long, text binary"
    )
    assert Decoder(fit_character_model(texts_df)).restore([b"i.d.i.o.t"]) == [b"idiot"]


def test_long_span_is_fully_restored_but_not_cached(model):
    decoder = Decoder(model.character_costs)
    assert decoder.restore([b"st" + b"u" * 5000 + b"p1d"]) == [b"stupid"]
    assert decoder.remembered.cache_info().currsize == 0


def test_scores_unseen_texts_after_deobfuscation(spark, model):
    rng = random.Random(3)
    suffixes = [
        "",
        "idiot moron",
        "1d10t m0r0n",
        "s t u p i d and looooser",
        "good 1337",
    ]
    rows = [(n, f"{generate_text(rng, 50)} {suffixes[n % 5]}") for n in range(100)]
    rows.append((101, f"{generate_text(rng, 50_000)} {' '.join(INSULTS)}"))
    scores = collect_by_id(score_toxicity(documents(spark, rows), model), "score")
    assert {
        n for n, score in scores.items() if score >= DEFAULT_TOXICITY_THRESHOLD
    } == {n for n in scores if n % 5 in (1, 2, 3)}


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs_df = documents(spark, make_edge_case_documents(random.Random(4)))
    assert all(
        0 < row.score < DEFAULT_TOXICITY_THRESHOLD
        for row in score_toxicity(docs_df, model).collect()
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == docs_df.count()
    )


def test_model_fitted_on_empty_data_drops_no_rows(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert (
        drop_toxic(documents(spark, [(1, "idiot"), (2, None)]), untrained_model).count()
        == 2
    )
    assert drop_toxic(documents(spark, []), untrained_model).count() == 0
