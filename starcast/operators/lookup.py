"""Join fact rows to dimension tables of any size, under any key skew.

The join strategy is chosen from measured sizes:

* a table within the session's broadcast threshold is broadcast, so the rows are not shuffled;
* a larger table is shuffled to the rows' buckets if they are bucketed by its key, again without shuffling the rows;
* if there are few rows, as in a micro-batch, the table is first prefiltered to their keys;
* if the row counts per key are known, the table rows for the most frequent keys are broadcast, up to
  the threshold, and only the rows with other keys are shuffled;
* otherwise both sides are shuffled, and each hot key is salted across several tasks.

All strategies are null-safe: null keys match each other.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starcast.functions.sql import named_columns
from starcast.operators.placement import Placement
from starcast.operators.sieve import Sieve
from starcast.operators.skew import SALT_COLUMN, Skew, filter_by_key_hashes
from starcast.session import get_broadcast_threshold, get_shuffle_partitions
from starcast.sources.scratch import checkpoint_with_aggregates
from starcast.sources.sizes import Size
from starcast.sources.store import Version

# Prefilter a table by key only if it has at least this many times as many rows as the left side.
KEY_PREFILTER_RATIO = 10
# Use a shuffle hash join instead of a sort-merge join while the table's size per partition is within this limit.
MAX_HASHED_PARTITION_BYTES = 32 * 2**20
# Fraction of the broadcast threshold to fill at average row size, leaving headroom for common keys with wider rows.
COMMON_KEY_FILL_RATIO = 0.9

# Skew of a join's left side: one value for all join keys, a mapping by join keys, or None if unknown.
SkewSpec = Skew | Mapping[tuple[str, ...], Skew] | None


@dataclass(frozen=True)
class Dimension:
    """A lookup table with its join keys and a guaranteed upper bound on its size."""

    frame: DataFrame
    keys: tuple[str, ...]
    size: Size
    totals: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def stage(cls, frame: DataFrame, *keys: str, **totals: str) -> "Dimension":
        """Checkpoint a table, computing its size and the SQL aggregates ``totals`` in the same pass."""
        checkpointed, metrics = checkpoint_with_aggregates(
            frame, **Size.aggregates(frame), **totals
        )
        return cls(
            checkpointed,
            keys,
            Size.from_totals(metrics),
            {name: metrics[name] for name in totals},
        )

    @classmethod
    def measure(cls, frame: DataFrame, *keys: str) -> "Dimension":
        """Measure a table that is cheap to re-read, without checkpointing it."""
        metrics = (
            frame.agg(*named_columns(**Size.aggregates(frame))).collect()[0].asDict()
        )
        return cls(frame, keys, Size.from_totals(metrics))

    @classmethod
    def stored(cls, version: Version, table: str, *keys: str) -> "Dimension":
        """Load a published table, using the size recorded at write time."""
        return cls(version.read(table), keys, version.size(table))

    def select(self, *columns: str, **expressions: str) -> "Dimension":
        """Select the keys and ``columns``, and add fixed-width columns computed from SQL ``expressions``."""
        computed = (
            f"{expression} AS {name}" for name, expression in expressions.items()
        )
        return replace(
            self, frame=self.frame.selectExpr(*self.keys, *columns, *computed)
        )

    def where(self, condition: str, rows: int | None = None) -> "Dimension":
        """Filter the table. Pass ``rows``, an upper bound on the remaining row count, to tighten the size bound."""
        size = self.size if rows is None else replace(self.size, rows=rows)
        return replace(self, frame=self.frame.where(condition), size=size)

    def keyed_by(self, *keys: str) -> "Dimension":
        """Return the same table with different join keys."""
        return replace(self, keys=keys)

    @cached_property
    def bytes(self) -> int:
        """The in-memory size of the whole table in a join."""
        return self.size.in_memory(self.frame.columns)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.bytes <= get_broadcast_threshold(self.frame.sparkSession)


# A subset of a join's left side, paired with the tables to join it to.
_JoinBranch = tuple[DataFrame, Sequence[Dimension]]


def lookup(
    rows: DataFrame, *tables: Dimension, how: str = "left", skew: SkewSpec = None
) -> DataFrame:
    """Join each table to ``rows`` on that table's keys, which must be numeric or string columns already in ``rows``.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Consecutive tables with the same keys
    share one shuffle of the rows. Pass ``skew`` if it is known, to avoid probing the rows for it.
    """
    branches, large_table_keys = [(rows, tables)], dict.fromkeys(
        table.keys for table in tables if not table.fits_broadcast
    )
    if not rows.isStreaming and not any(
        Placement.of(rows, keys) for keys in large_table_keys
    ):
        for keys in large_table_keys:
            if key_skew := _get_skew_for_keys(skew, keys):
                branches = _split_by_common_keys(branches, keys, key_skew)
    return reduce(
        DataFrame.unionByName,
        (
            _join_all(branch_rows, branch_tables, how, skew)
            for branch_rows, branch_tables in branches
        ),
    )


def semi_join(rows: DataFrame, table: Dimension, skew: SkewSpec = None) -> DataFrame:
    """Return the rows that have a match in ``table``, for cases where most do not.

    Where worthwhile, a Bloom filter drops most unmatched rows before the shuffle.
    """
    bloom_filter = (
        None
        if table.fits_broadcast
        else Sieve.of(table.frame, table.keys, table.size.rows)
    )
    return lookup(
        bloom_filter.sift(rows) if bloom_filter else rows,
        table,
        how="left_semi",
        skew=skew,
    )


def join_salted(
    salted: DataFrame, tables: Sequence[Dimension], how: str, skew: Skew
) -> DataFrame:
    """Shuffle-join tables that share the same keys to rows salted with ``skew.salt``."""
    for table in tables:
        strategy = _choose_join_strategy(
            table, get_shuffle_partitions(salted.sparkSession)
        )
        salted = _null_safe_join(
            salted,
            skew.replicate(table.frame, table.keys),
            _get_salted_keys(table.keys, skew),
            how,
            strategy,
        )
    return salted.drop(SALT_COLUMN)


def partition_for_joins(rows: DataFrame, keys: Sequence[str], skew: Skew) -> DataFrame:
    """Salt and repartition rows so that, once they are cached, ``join_salted`` shuffles only the tables."""
    salted = skew.salt(rows, keys)
    partition_exprs = (
        F.expr(f"coalesce({key}, {_null_placeholder_sql(salted, key)})")
        for key in _get_salted_keys(keys, skew)
    )
    return salted.repartition(
        get_shuffle_partitions(rows.sparkSession), *partition_exprs
    )


def _get_skew_for_keys(skew: SkewSpec, keys: tuple[str, ...]) -> Skew | None:
    return skew.get(keys) if isinstance(skew, Mapping) else skew


def _split_by_common_keys(
    branches: list[_JoinBranch], keys: tuple[str, ...], skew: Skew
) -> list[_JoinBranch]:
    """Split the most frequent keys into separate branches, with the large tables filtered to those keys."""
    large_tables = {
        i: table
        for i, table in enumerate(branches[0][1])
        if table.keys == keys and not table.fits_broadcast
    }
    budget_bytes = COMMON_KEY_FILL_RATIO * get_broadcast_threshold(
        branches[0][0].sparkSession
    )
    common_keys = skew.commonest(
        min(
            budget_bytes * table.size.rows / max(table.bytes, 1)
            for table in large_tables.values()
        )
    )
    if common_keys is None:
        return branches
    filtered_tables = {
        i: Dimension.stage(filter_by_key_hashes(table.frame, keys, common_keys), *keys)
        for i, table in large_tables.items()
    }
    common_branches = [
        (
            filter_by_key_hashes(rows, keys, common_keys),
            [filtered_tables.get(*entry) for entry in enumerate(tables)],
        )
        for rows, tables in branches
    ]
    return [
        (filter_by_key_hashes(rows, keys, common_keys, wanted=False), tables)
        for rows, tables in branches
    ] + common_branches


def _join_all(
    rows: DataFrame, tables: Sequence[Dimension], how: str, skew: SkewSpec
) -> DataFrame:
    joined = rows
    small_tables = [table for table in tables if table.fits_broadcast]
    large_tables = [table for table in tables if not table.fits_broadcast]
    # Run co-located joins first, before a shuffle destroys the rows' bucketing.
    large_tables.sort(key=lambda table: Placement.of(rows, table.keys) is None)
    for keys, group in groupby(large_tables, key=lambda table: table.keys):
        if (placement := Placement.of(rows, keys)) and (
            bucket_skew := placement.spread_of(rows)
        ):
            for table in group:
                joined = _join_colocated(joined, table, how, placement, bucket_skew)
            continue
        key_skew = _get_skew_for_keys(skew, keys) or Skew.probe(rows, keys)
        prefiltered = _prefilter_tables(list(group), rows, key_skew)
        small_tables += [table for table in prefiltered if table.fits_broadcast]
        if shuffle_tables := [
            table for table in prefiltered if not table.fits_broadcast
        ]:
            joined = join_salted(
                key_skew.salt(joined, keys), shuffle_tables, how, key_skew
            )
    # Run broadcast joins last, so that their columns are never shuffled.
    for table in small_tables:
        joined = _null_safe_join(joined, table.frame, table.keys, how, "broadcast")
    return joined


def _prefilter_tables(
    tables: list[Dimension], rows: DataFrame, skew: Skew
) -> list[Dimension]:
    """If ``rows`` is small, filter the tables with a broadcast semi-join on its keys to avoid shuffling them."""
    keys = tables[0].keys
    if skew.estimated_rows * KEY_PREFILTER_RATIO > min(
        table.size.rows for table in tables
    ):
        return tables
    if Size(round(skew.estimated_rows)).in_memory(keys) > get_broadcast_threshold(
        rows.sparkSession
    ):
        return tables
    distinct_keys = Dimension.stage(rows.selectExpr(*keys).distinct(), *keys)
    if not distinct_keys.fits_broadcast:
        return tables
    return [
        Dimension.stage(lookup(table.frame, distinct_keys, how="left_semi"), *keys)
        for table in tables
    ]


def _join_colocated(
    rows: DataFrame, table: Dimension, how: str, placement: Placement, bucket_skew: Skew
) -> DataFrame:
    """Equi-join on the slot only, as an extra join key would shuffle the rows. Keys are a residual condition."""
    key, slot = placement.key, placement.slot
    right = placement.deliver(table.frame, bucket_skew).withColumnsRenamed(
        {key: "_their_key", slot: "_their_slot"}
    )
    join_condition = F.expr(
        f"{slot} = _their_slot AND IF({key} IS NULL, _their_key IS NULL, {key} = _their_key)"
    )
    joined = rows.join(
        right.hint(_choose_join_strategy(table, placement.buckets)), join_condition, how
    )
    return joined.drop("_their_key", "_their_slot")


def _choose_join_strategy(table: Dimension, num_partitions: int) -> str:
    return (
        "shuffle_hash"
        if table.bytes <= MAX_HASHED_PARTITION_BYTES * num_partitions
        else "merge"
    )


def _get_salted_keys(keys: Sequence[str], skew: Skew) -> Sequence[str]:
    return keys if skew.hot is None else (*keys, SALT_COLUMN)


def _null_safe_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    """Join so that null keys match each other.

    Nulls are hashed as a placeholder value and distinguished by a residual condition. ``<=>`` would add a
    second hash key, which rules out Spark's smaller and faster hash table for a single integer key.
    """
    placeholders = {key: _null_placeholder_sql(right, key) for key in keys}
    conditions = []
    for key, placeholder in placeholders.items():
        right_key = f"_their_{key}"
        right = right.withColumnRenamed(key, right_key)
        conditions += [
            f"coalesce({key}, {placeholder}) = coalesce({right_key}, {placeholder})",
            f"IF({key} IS NULL, {right_key} IS NULL, {right_key} IS NOT NULL)",
        ]
    joined = rows.join(right.hint(strategy), F.expr(" AND ".join(conditions)), how)
    return joined.drop(*(f"_their_{key}" for key in keys))


def _null_placeholder_sql(frame: DataFrame, key: str) -> str:
    return "''" if isinstance(frame.schema[key].dataType, StringType) else "0"
