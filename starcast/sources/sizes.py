"""Measured table sizes. File sizes and planner estimates can be far too low for safe broadcast decisions."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StringType

WORD_BYTES = 8

_ROW_COUNT_KEY = "size_in_rows"
_PAYLOAD_PREFIX = "payload_of_"


@dataclass(frozen=True)
class Size:
    """An upper bound on a table's row count, and on the bytes in each string, binary or array column."""

    rows: int
    payload: Mapping[str, int] = field(default_factory=dict)

    @staticmethod
    def aggregates(df: DataFrame) -> dict[str, str]:
        """Return SQL aggregate expressions that measure a DataFrame of scalars and numeric arrays."""
        agg_exprs = {_ROW_COUNT_KEY: "count(*)"}
        for column in df.schema:
            if isinstance(column.dataType, StringType | BinaryType):
                agg_exprs[_PAYLOAD_PREFIX + column.name] = (
                    f"sum(octet_length(`{column.name}`))"
                )
            elif isinstance(column.dataType, ArrayType):
                agg_exprs[_PAYLOAD_PREFIX + column.name] = (
                    f"sum(array_size(`{column.name}`)) * {WORD_BYTES}"
                )
        return agg_exprs

    @classmethod
    def from_totals(cls, metrics: Mapping[str, Any]) -> "Size":
        """Build a ``Size`` from the results of ``aggregates``."""
        payload = {
            name.removeprefix(_PAYLOAD_PREFIX): value or 0
            for name, value in metrics.items()
            if name.startswith(_PAYLOAD_PREFIX)
        }
        return cls(metrics[_ROW_COUNT_KEY], payload)

    def __add__(self, other: "Size") -> "Size":
        return Size(
            self.rows + other.rows, dict(Counter(self.payload) + Counter(other.payload))
        )

    def in_memory(self, columns: Sequence[str]) -> int:
        """Estimate the columns' bytes as Spark rows: a word per field, one for the null bitmap, and the payload."""
        fixed_bytes = self.rows * WORD_BYTES * (len(columns) + 1)
        return fixed_bytes + sum(self.payload.get(column, 0) for column in columns)
