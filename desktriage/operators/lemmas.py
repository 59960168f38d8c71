"""Stop word removal and noun lemmatization using built-in or user-supplied word lists."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from desktriage.functions.text import strip_non_letters
from desktriage.operators.joins import salted_left_join
from desktriage.runtime import create_local_df, materialize

MAX_INLINE_WORDS = 200_000

# English (plural suffix, singular suffix) pairs.
PLURAL_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# English function words, plus the fragments left by tokenizing contractions.
DEFAULT_STOP_WORDS = """
    a about above after again against all also am an and any are aren as at be because been before being below between
    both but by can could couldn d did didn do does doesn doing don down during each either few for from had hadn has
    hasn have haven having he her here hers herself him himself his how i if in into is isn it its itself just ll m may
    me might more most must my myself neither no nor not of off on once only onto or other our ours ourselves out over
    re s shall she should shouldn since so some such t than that the their theirs them themselves then there these they
    this those though through to too under until up upon us ve very was wasn we were weren what when where whether which
    while who whom whose why will with within without would wouldn yet you your yours yourself yourselves
""".split()

# Cleaned text contains only lowercase ASCII words, so other word list entries can never match.
_LOWERCASE_WORD_PATTERN = r"\A[a-z]+\z"


def build_word_replacements(
    stop_words: DataFrame, noun_lexicon: DataFrame
) -> DataFrame:
    """Build a ``word`` to ``lemma`` lookup table, omitting unchanged words. Stop words map to an empty string.

    The suffix rules are applied in reverse to the lexicon once, rather than to every token in the corpus.
    A word with several candidate lemmas maps to the shortest, with ties broken alphabetically.
    """
    noun = F.col("noun")
    plurals = [
        F.when(
            noun.endswith(singular),
            F.concat(F.left(noun, F.length(noun) - len(singular)), F.lit(plural)),
        )
        for plural, singular in PLURAL_SUFFIX_RULES
    ]
    word_forms = noun_lexicon.where(noun.rlike(_LOWERCASE_WORD_PATTERN)).select(
        F.explode(F.array(noun, "irregular_form", *plurals)).alias("word"),
        noun.alias("lemma"),
    )
    return (
        word_forms.unionByName(stop_words.select("word", F.lit("").alias("lemma")))
        .where(F.col("word").rlike(_LOWERCASE_WORD_PATTERN))
        .groupBy("word")
        .agg(F.min_by("lemma", F.struct(F.length("lemma"), "lemma")).alias("lemma"))
        .where(F.col("word") != F.col("lemma"))
    )


@dataclass(frozen=True)
class Lemmatizer:
    """Cleans and lemmatizes raw messages, preserving token order and duplicates.

    Dictionary-sized word lists are inlined as hash set lookups in one projection. Larger ones are joined as a table.
    """

    replacements: dict[str, str] | DataFrame

    @classmethod
    def from_word_lists(
        cls,
        stop_words: DataFrame,
        noun_lexicon: DataFrame,
        max_inline_words: int = MAX_INLINE_WORDS,
    ) -> Lemmatizer:
        """Build a lemmatizer from a stop word table (``word``) and a noun lexicon (``noun, irregular_form``)."""
        replacements = build_word_replacements(stop_words, noun_lexicon)
        head = replacements.limit(max_inline_words + 1).collect()
        return cls(
            dict(sorted(head))
            if len(head) <= max_inline_words
            else materialize(replacements, "lemmas")
        )

    @classmethod
    def with_defaults(
        cls,
        spark: SparkSession,
        stop_words: DataFrame | None = None,
        noun_lexicon: DataFrame | None = None,
    ) -> Lemmatizer:
        """Call :meth:`from_word_lists`, defaulting to English stop words and an empty noun lexicon."""
        if stop_words is None:
            stop_words = create_local_df(spark, zip(DEFAULT_STOP_WORDS), "word string")
        if noun_lexicon is None:
            noun_lexicon = create_local_df(
                spark, [], "noun string, irregular_form string"
            )
        return cls.from_word_lists(stop_words, noun_lexicon)

    def transform(
        self,
        df: DataFrame,
        text_col: str = "ticket_text",
        output_col: str = "lemma_text",
    ) -> DataFrame:
        """Add ``output_col`` with the space-separated lemmas of ``text_col``."""
        tokenized_df = df.withColumn(
            "_tokens", F.split(strip_non_letters(F.coalesce(text_col, F.lit(""))), " ")
        )
        if isinstance(self.replacements, DataFrame):
            lemmatized_df = self._replace_by_join(tokenized_df)
        else:
            lemmatized_df = tokenized_df.withColumn("_lemmas", self._replace_inline())
        return lemmatized_df.withColumn(output_col, F.concat_ws(" ", "_lemmas")).drop(
            "_tokens", "_lemmas"
        )

    def _replace_inline(self) -> Column:
        """Build the lemma lookup as a SQL string, since passing thousands of literals to the JVM one by one is slow."""
        stop_words = [
            "",
            *(word for word, lemma in self.replacements.items() if not lemma),
        ]
        s_plurals = [
            word
            for word, lemma in self.replacements.items()
            if lemma and word == f"{lemma}s"
        ]
        other_forms = {
            word: lemma
            for word, lemma in self.replacements.items()
            if lemma and word != f"{lemma}s"
        }
        lemma_sql = "word"
        if other_forms:
            # Spark scans literal maps linearly, so guard the lookup with a membership test.
            lookup_sql = f"map_from_arrays(array({_to_sql_literals(other_forms)}), array({_to_sql_literals(other_forms.values())}))[word]"
            lemma_sql = f"if(word IN ({_to_sql_literals(other_forms)}), {lookup_sql}, {lemma_sql})"
        if s_plurals:
            lemma_sql = f"if(word IN ({_to_sql_literals(s_plurals)}), substring(word, 1, length(word) - 1), {lemma_sql})"
        return F.expr(
            f"transform(filter(_tokens, word -> word NOT IN ({_to_sql_literals(stop_words)})), word -> {lemma_sql})"
        )

    def _replace_by_join(self, tokenized_df: DataFrame) -> DataFrame:
        indexed_df = materialize(
            tokenized_df.withColumn("_row", F.monotonically_increasing_id()), "tokens"
        )
        tokens = indexed_df.select(
            "_row", F.posexplode("_tokens").alias("place", "word")
        ).where(F.col("word") != "")
        lemmas = (
            salted_left_join(
                tokens,
                [self.replacements.withColumn("_row", F.lit(0))],
                "word",
                row_id="_row",
            )
            .select("_row", "place", F.coalesce("lemma", "word").alias("lemma"))
            .where(F.col("lemma") != "")
            .groupBy("_row")
            .agg(
                F.array_sort(F.collect_list(F.struct("place", "lemma")))["lemma"].alias(
                    "_lemmas"
                )
            )
        )
        return indexed_df.join(lemmas, "_row", "left").drop("_row")


def _to_sql_literals(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)
