"""Column expressions that clean raw customer messages and normalize category values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from desktriage.layout import MISSING_TEXT_PLACEHOLDER, UNKNOWN_CATEGORY

# Unicode whitespace and U+001C to U+001F. Java's \s only covers ASCII.
WHITESPACE_CHARS = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
# The body of a regex character class matching Unicode letters, numbers and the underscore.
WORD_CHAR_CLASS = r"\p{L}\p{N}_"

# (required substring, pattern, replacement) rules, applied in order to lowercased text with normalized whitespace.
# All patterns run in linear time because messages can contain long logs.
_CLEANING_RULES = (
    ("http", r"http[^ ]+", ""),  # URLs
    ("@", r"(?<![^ ])[^ ][^ @]*+@[^ ]+", ""),  # email addresses
    ("&", rf"&[{WORD_CHAR_CLASS}]++;", ""),  # HTML entities
    (
        "<",
        r"<[^>]++>|(<[^>]*+\z)",
        "$1",
    ),  # HTML tags; an unclosed tag is kept and consumed in a single match
)

# Strings treated as missing values in a category column.
_MISSING_VALUE_STRINGS = ("", "nan", "none")


def fill_missing_text(text: Column) -> Column:
    """Replace null text with a placeholder. Empty strings are left unchanged."""
    return F.coalesce(text, F.lit(MISSING_TEXT_PLACEHOLDER))


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return text.isNotNull() & text.rlike(f"[^{WHITESPACE_CHARS}]")


def strip_non_letters(text: Column) -> Column:
    """Lowercase the text and remove URLs, email addresses, markup and non-letters. Repeated spaces are preserved.

    Order numbers and IP addresses need no dedicated pattern, since they consist of non-letters.
    """

    def make_replacer(
        marker: str, pattern: str, replacement: str
    ) -> Callable[[Column], Column]:
        return lambda x: F.when(
            x.contains(marker), F.regexp_replace(x, pattern, replacement)
        ).otherwise(x)

    # Wrap the text in a single-element array so that each step can reference it three times but evaluate it once.
    wrapped_text = F.array(_normalize_whitespace(F.lower(text)))
    for rule in _CLEANING_RULES:
        wrapped_text = F.transform(wrapped_text, make_replacer(*rule))
    return F.regexp_replace(F.get(wrapped_text, 0), f"[^{ascii_lowercase} ]+", "")


def split_independent_segments(tokens: Sequence[str]) -> list[tuple[str, ...]]:
    """Split a message, given as word and separator tokens, into segments that can be cleaned independently.

    Only an HTML tag can span a space, so cleaning the segments is equivalent to cleaning the whole message,
    regardless of which words are removed.
    """
    tag_start = next((i for i, token in enumerate(tokens) if "<" in token), len(tokens))
    tag_end = max(
        (i for i in range(tag_start, len(tokens)) if ">" in tokens[i]), default=-1
    )
    segments = [[]]
    for i, token in enumerate(tokens):
        head, *rest = [token] if tag_start <= i <= tag_end else token.split(" ", 1)
        segments[-1].append(head)
        if rest:
            segments.append(rest)
    return list(map(tuple, segments))


def clean_text(text: Column) -> Column:
    """Normalize a message to lowercase a-z words separated by single spaces."""
    return F.trim(F.regexp_replace(strip_non_letters(text), "  +", " "))


def raw_word_count(text: Column) -> Column:
    """Count whitespace-delimited tokens, returning 0 for null."""
    return F.size(
        F.array_remove(
            F.split(_normalize_whitespace(F.coalesce(text, F.lit(""))), " "), ""
        )
    ).cast("long")


def compute_text_statistics(raw_text: Column, lemma_text: Column) -> dict[str, Column]:
    """Return word count, character count, average word length (including spaces) and sentence count.

    The sentence count is computed from ``raw_text`` and the other statistics from ``lemma_text``.
    """
    char_count = F.octet_length(lemma_text)
    word_count = F.when(char_count == 0, 0).otherwise(
        _count_occurrences(lemma_text, " ") + 1
    )
    return {
        "word_count": word_count,
        "char_count": char_count,
        "avg_word_len": F.coalesce(F.try_divide(char_count, word_count), F.lit(0.0)),
        "sentence_count": F.zeroifnull(
            sum(_count_occurrences(raw_text, terminator) for terminator in ".!?")
        )
        + 1,
    }


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the regex matches anywhere, using Unicode case-insensitive matching. Null is treated as empty."""
    return F.coalesce(text, F.lit("")).rlike(f"(?iu){pattern}")


def normalize_category(value: Column) -> Column:
    """Trim and lowercase the value, mapping missing values to ``UNKNOWN_CATEGORY``."""
    normalized = F.lower(F.btrim(F.coalesce(value, F.lit("")), F.lit(WHITESPACE_CHARS)))
    return F.when(normalized.isin(*_MISSING_VALUE_STRINGS), UNKNOWN_CATEGORY).otherwise(
        normalized
    )


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def _normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with a space.

    Excluding printable ASCII first lets most characters skip the long whitespace character class.
    """
    return F.regexp_replace(text, f"[[^ -~]&&[{WHITESPACE_CHARS}]]", " ")


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
