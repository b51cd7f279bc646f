"""Column expressions shared by the operators."""

from aisle.functions.text import (
    first_value, flat_value, has_locale, index_tokens, locale_values,
    remove_stopwords, stopword_tokens, strip_ws,
)

__all__ = [
    "first_value", "flat_value", "has_locale", "index_tokens", "locale_values",
    "remove_stopwords", "stopword_tokens", "strip_ws",
]
