"""SQL string builders for expressions that span hundreds of columns.

Every ``Column`` operator is a call into the JVM, so parsing a single SQL string builds a wide
expression much faster than chaining operators.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a full-precision DOUBLE literal."""
    if not math.isfinite(value):
        raise ValueError(f"Expected a finite number, not {value}.")
    return f"{float(value)!r}D"


def number(value: float) -> str:
    """Format an int as an integer literal and any other number as a DOUBLE literal."""
    return str(value) if isinstance(value, int) else double(value)


def double_array(values: Iterable[float]) -> str:
    """Format any number of finite values as a single constant ``array<double>`` expression."""
    return f"from_json('{json.dumps(list(map(float, values)))}', 'array<double>')"


def weighted_sum(
    columns: Iterable[str], weights: Iterable[float], intercept: float
) -> str:
    """Build a SQL expression for ``intercept`` plus the weighted sum of the columns."""
    terms = [
        f"{quoted(c)} * {double(w)}" for c, w in zip(columns, weights, strict=True)
    ]
    return sum_of([double(intercept), *terms])


def sum_of(terms: list[str]) -> str:
    """Build a sum as a balanced tree, since a long chain would overflow the analyzer's stack."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({sum_of(terms[:mid])} + {sum_of(terms[mid:])})"
