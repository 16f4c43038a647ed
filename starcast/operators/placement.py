"""Skew-aware bucketing, so that joins and aggregations on the bucketed key do not shuffle the rows.

Bucketing by the key itself would put a hot key in a single file and would not support null-safe joins.
Rows are therefore bucketed by a *slot*, a non-null column derived from the key and its salt, the *piece*.
A regular key has one slot, and a hot key has one per salt value.

Slot and piece are ordinary columns that only affect the query plan: results stay the same after the rows
have been filtered, shuffled or combined with others. Drop both columns if you modify the key itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import named_columns
from starcast.operators.skew import SALT_COLUMN, Skew
from starcast.sources.layout import Layout

_BUCKETS = "buckets"


@dataclass(frozen=True)
class Placement:
    """A bucketing spec that distributes rows over ``buckets`` buckets by the integer column ``key``."""

    key: str
    buckets: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Placement | None":
        """Read the bucketing spec for ``keys`` from the rows' schema, or return None if there is none."""
        candidate, schema = cls(keys[0], 0), rows.schema
        if len(keys) > 1 or not {candidate.slot, candidate.piece} <= set(schema.names):
            return None
        buckets = schema[candidate.slot].metadata.get(_BUCKETS)
        return cls(candidate.key, buckets) if buckets else None

    @property
    def slot(self) -> str:
        """The name of the bucketing column."""
        return f"{self.key}_slot"

    @property
    def piece(self) -> str:
        """The name of the column that holds the zero-based salt."""
        return f"{self.key}_piece"

    def layout(self, *partition_by: str) -> Layout:
        """Return the storage layout for writing the bucketed rows."""
        return Layout(partition_by, self.slot, self.buckets)

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the slot and piece columns, salting keys that would overload a bucket."""
        rows = rows.drop(self.slot, self.piece)
        skew = Skew.probe(rows, [self.key], self.buckets)
        return self._with_slots(skew.salt(rows, [self.key]))

    def spread_of(self, rows: DataFrame) -> Skew | None:
        """Return which keys of the bucketed rows are salted, or None if some rows have no bucket assignment.

        File statistics let this scan skip nearly everything but the salted rows.
        """
        return Skew.from_pieces(
            rows.where(f"{self.piece} > 0 OR {self.piece} IS NULL"),
            [self.key],
            self.piece,
        )

    def deliver(self, table: DataFrame, skew: Skew) -> DataFrame:
        """Replicate each row of a dimension table once per slot of its key."""
        return self._with_slots(skew.replicate(table, [self.key])).drop(self.piece)

    def _with_slots(self, salted: DataFrame) -> DataFrame:
        salt_expr = SALT_COLUMN if SALT_COLUMN in salted.columns else "0L"
        slot = F.expr(f"coalesce({self.key}, 0L) ^ shiftleft({salt_expr}, 32)")
        bucketing_columns = slot.alias(
            self.slot, metadata={_BUCKETS: self.buckets}
        ), F.expr(f"int({salt_expr}) AS {self.piece}")
        return (
            salted.drop(self.slot, self.piece)
            .select("*", *bucketing_columns)
            .drop(SALT_COLUMN)
        )


def get_bucketing_columns(rows: DataFrame, key: str = "user_id") -> list[str]:
    """Return the columns a projection must keep to preserve bucketing, or an empty list for unbucketed rows."""
    placement = Placement.of(rows, [key])
    return [placement.slot, placement.piece] if placement else []


def sum_by_key(rows: DataFrame, key: str, *extra_keys: str, **terms: str) -> DataFrame:
    """Sum SQL expressions per key. Bucketed rows are pre-aggregated per bucket, so only partial sums are shuffled."""
    if placement := Placement.of(rows, [key]):
        partial_sums = named_columns(
            **{name: f"sum({term})" for name, term in terms.items()}
        )
        rows, terms = rows.groupBy(placement.slot, key, *extra_keys).agg(
            *partial_sums
        ), {name: name for name in terms}
    return rows.groupBy(key, *extra_keys).agg(
        *named_columns(**{name: f"sum({term})" for name, term in terms.items()})
    )
