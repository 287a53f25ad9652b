"""Parse tokens, categories and numbers from user-entered text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sorthouse.functions.literals import nested_literal, index_in_literals

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A signed decimal or infinity, allowing ASCII whitespace. A plain cast also accepts 1d and 0x1p3.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def normalize_token(text: Column) -> Column:
    """Trim surrounding whitespace and lowercase the text."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))


def encode_token(text: Column, tokens: Sequence[str]) -> Column:
    """Return the index of the normalized text in ``tokens``, or null if not found."""
    # Fast path: most values match the capitalized token exactly, which avoids an expensive trim.
    capitalized = [token.capitalize() if token.isascii() else token for token in tokens]
    return F.coalesce(
        index_in_literals(capitalized, text),
        index_in_literals(tokens, normalize_token(text)),
    )


def one_hot(text: Column, categories: Sequence[str]) -> Column:
    """One-hot encode the text over distinct ``categories``. Unknown values encode as all zeros.

    The result is sliced from a literal, so the expression does not grow with the category count.
    """
    width = len(categories)
    template = nested_literal([0] * width + [1] + [0] * width, "array<int>")
    return F.slice(
        template,
        width + 1 - F.coalesce(index_in_literals(categories, text), F.lit(width)),
        width,
    )


def number(text: Column) -> Column:
    """Parse the text as a double, or return null if invalid. Accepts infinities but not NaN."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)
