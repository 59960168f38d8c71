"""Tests for text cleaning, lemmatization and text statistics. All inputs are synthetic and deliberately noisy."""

import random
import re
import time

from pyspark.sql import functions as F

from desktriage.functions import text
from desktriage.operators.cleaning import process_text
from desktriage.operators.lemmas import Lemmatizer
from desktriage.runtime import create_local_df
from tests.support import evaluate_expression, get_physical_plan

FRAGMENTS = [
    *"ab@@<>&;#. \n\u00a0\x1c\x85_Z9é\u212a\u0663\U0001d400\U0001f600",
    "http",
    "&amp;",
    "1.2.3.4",
    "<b>",
]


def clean_by_definition(message: str) -> str:
    message = message.lower()
    # Strip URLs, email addresses, HTML entities and tags, order numbers, IP addresses and non-letters.
    for pattern in (
        r"http\S+",
        r"\S+@\S+",
        r"&\w+;",
        r"<[^>]+>",
        r"#\d+",
        r"\b\d+\.\d+\.\d+\.\d+\b",
        r"[^a-z\s]",
    ):
        message = re.sub(pattern, "", message)
    return " ".join(message.split())


def make_small_lemmatizer(spark, **options) -> Lemmatizer:
    nouns = [
        "box",
        "glass",
        "glasses",
        "ax",
        "axe",
        "wolf",
        "woman",
        "policy",
        "Church",
        "it",
        "news",
    ]
    lexicon = [
        *[(noun, None) for noun in nouns],
        ("axis", "axes"),
        ("child", "children"),
        ("child", "children"),
    ]
    return Lemmatizer.from_word_lists(
        create_local_df(
            spark, [("the",), ("no",), ("it",), ("it",), ("isn't",)], "word string"
        ),
        create_local_df(spark, lexicon, "noun string, irregular_form string"),
        **options,
    )


def test_clean_text_examples(spark):
    cases = {
        "Can't open #991 see http://x.example/a NOW!!!": "cant open see now",
        "mail a1@b.example &amp; <b>wait</b> 10.0.0.1": "mail wait",
        "love it <3 thanks <br> bye": "love it bye",
        "Café T-Shirt": "caf tshirt",
        "": "",
    }
    assert evaluate_expression(spark, text.clean_text, list(cases)) == list(
        cases.values()
    )


def test_cleaning_matches_reference_implementation_on_random_input(spark):
    rng = random.Random(1)
    messages = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5_000)
    ]
    assert evaluate_expression(spark, text.clean_text, messages) == list(
        map(clean_by_definition, messages)
    )
    assert evaluate_expression(spark, text.raw_word_count, messages) == [
        len(message.split()) for message in messages
    ]


def test_long_texts_are_cleaned_in_linear_time_without_truncation(spark):
    size, start_time = 1_000_000, time.monotonic()
    cleaned = evaluate_expression(
        spark,
        text.clean_text,
        ["a" * size + " end", "<" * size + "end", "&" + "b" * size],
    )
    assert cleaned == ["a" * size + " end", "end", "b" * size]
    assert evaluate_expression(
        spark, text.normalize_category, ["A" + " " * size + "b "]
    ) == ["a" + " " * size + "b"]
    assert time.monotonic() - start_time < 60


def test_has_content_treats_unicode_whitespace_as_blank(spark):
    assert (
        evaluate_expression(
            spark, text.has_content, [None, "", "\u2003\x1f\n", "\u200b", "."]
        )
        == [False] * 3 + [True] * 2
    )


def test_categories_are_normalized_idempotently(spark):
    raw_categories = [" EMAIL\t", "Web Form", None, "None", " NaN\u00a0", "\x1c", "Île"]
    expected = ["email", "web form", "unknown", "unknown", "unknown", "unknown", "île"]
    assert (
        evaluate_expression(spark, text.normalize_category, raw_categories) == expected
    )
    assert evaluate_expression(spark, text.normalize_category, expected) == expected


def test_inline_and_join_based_lemmatization_match(spark):
    cases = {
        "The boxes, the BOXES!": "box box",
        "glasses axes wolves women policies": "glass ax wolf woman policy",
        "children churches news dogs": "child churches news dogs",
        "it its isn't": "it isnt",
        "the": "",
        None: "",
    }
    messages_df = create_local_df(
        spark, [(message,) for message in cases], "ticket_text string"
    ).coalesce(1)
    inline_df = make_small_lemmatizer(spark).transform(messages_df)
    assert dict(inline_df.collect()) == cases
    assert "Exchange" not in get_physical_plan(inline_df)
    assert (
        dict(
            make_small_lemmatizer(spark, max_inline_words=3)
            .transform(messages_df)
            .collect()
        )
        == cases
    )


def test_large_lexicon_uses_inline_lookup(spark):
    nouns_df = spark.range(60_000).selectExpr(
        "translate(string(id), '0123456789', 'abcdefxzsy') AS noun"
    )
    lemmatizer = Lemmatizer.from_word_lists(
        nouns_df.limit(0).toDF("word"), nouns_df.withColumn("irregular_form", F.lit(""))
    )
    lemmas_df = lemmatizer.transform(
        create_local_df(spark, [("bcdes bcdies bcdves plain",)], "ticket_text string")
    )
    assert isinstance(lemmatizer.replacements, dict)
    assert lemmas_df.first().lemma_text == "bcde bcdy bcdf plain"


def test_empty_word_lists_leave_cleaned_tokens_unchanged(spark):
    messages_df = create_local_df(spark, [("The  boxes",)], "ticket_text string")
    assert Lemmatizer({}).transform(messages_df).first().lemma_text == "the boxes"


def test_text_statistics_handle_null_and_non_alphabetic_messages(spark):
    messages_df = create_local_df(
        spark,
        [(1, None), (2, "123..."), (3, "Boxes? Boxes!")],
        "id int, ticket_text string",
    )
    result_df = process_text(messages_df, make_small_lemmatizer(spark)).orderBy("id")
    assert result_df.select(
        F.struct("word_count", "char_count", "avg_word_len", "sentence_count")
    ).collect() == [
        ((2, 20, 10.0, 1),),
        ((0, 0, 0.0, 4),),
        ((2, 7, 3.5, 3),),
    ]
