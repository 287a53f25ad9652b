"""Literals and identifiers for generated expressions.

Expressions with one term per feature are built as SQL strings, because the Column API makes
several JVM calls per term.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_sql(name: str) -> str:
    """Quote a column name so that dots and spaces are treated as part of the identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a double as SQL at full precision. Infinities and NaN are supported."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def text_sql(text: str) -> str:
    """Format a string as a hex-encoded SQL literal to prevent SQL injection."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a list or dictionary to a literal column of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def index_in_literals(values: Sequence[str], text: Column) -> Column:
    """Return the zero-based index of ``text`` in ``values``, or null if not found."""
    index_by_value = {value: index for index, value in enumerate(values)}
    return F.try_element_at(nested_literal(index_by_value, "map<string,int>"), text)
