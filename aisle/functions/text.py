"""Column expressions for localized attributes, white space and tokenizing.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab, newline, no-break
# space, ideographic space, ...), as a Java regex class.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Index tokens: maximal runs of Unicode letters or digits.
INDEX_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Stop-word tokens: a run of letters or digits, optionally followed by an
# apostrophe and letters ("don't"), or one code point that is neither a
# letter, a digit nor white space (punctuation, symbols, emoji).
STOPWORD_TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?|[^\p{L}\p{N}\p{IsWhite_Space}]"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing White_Space characters (``trim`` only removes spaces)."""
    return F.regexp_replace(col_(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def locale_values(c: str | Column, locale: str = "en_US") -> Column:
    """The values of the entries tagged exactly ``locale``, in array order.

    Entries with a null or different tag are skipped; a null attribute gives
    an empty array, never null.
    """
    picked = F.transform(F.filter(col_(c), lambda e: e["language_tag"] == F.lit(locale)),
                         lambda e: e["value"])
    return F.coalesce(picked, empty_strings())


def first_value(values: Column) -> Column:
    """First element of an array of strings, else ''."""
    return F.coalesce(F.try_element_at(values, F.lit(1)), F.lit(""))


def has_locale(c: str | Column, locale: str = "en_US") -> Column:
    """True when the attribute holds an entry tagged exactly ``locale``."""
    return F.coalesce(F.exists(col_(c), lambda e: e["language_tag"] == F.lit(locale)), F.lit(False))


def flat_value(values: Column) -> Column:
    """Values joined with one space and stripped; null when there are none."""
    return F.when(F.size(values) > 0, strip_ws(F.array_join(values, " ")))


def index_tokens(c: str | Column) -> Column:
    """Lower-cased index tokens of a text; null text gives null."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(INDEX_TOKEN_PATTERN), 0)


def stopword_tokens(c: str | Column) -> Column:
    """Case-preserving tokens for stop-word removal; null text gives null."""
    return F.regexp_extract_all(col_(c), F.lit(STOPWORD_TOKEN_PATTERN), 0)


def remove_stopwords(c: str | Column, stop_words: list[str]) -> Column:
    """Drop tokens whose lower-case form is a stop word; rejoin with spaces.

    Case, order and repeats of the kept tokens survive. Null gives null and a
    text with nothing left gives ''. The stop list becomes an ``InSet``
    literal, evaluated once per token with no join.
    """
    words = sorted({w.lower() for w in stop_words})
    kept = F.filter(stopword_tokens(c), lambda t: ~F.lower(t).isin(words))
    return F.array_join(kept, " ")
