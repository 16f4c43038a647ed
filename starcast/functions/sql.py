"""The small pieces from which SQL expressions are put together."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Turn ``name="SQL"`` pairs into columns, for ``agg``, ``groupBy`` and ``observe``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """A DOUBLE literal. Without the suffix, SQL would read ``4.83`` as a decimal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(elements: Iterable[str]) -> str:
    """An array of the given expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str | int) -> str:
    """A struct of the given expressions. ``inline`` turns an array of them into rows."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
