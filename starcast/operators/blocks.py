"""Partition rows into blocks once, then join dimension tables without reshuffling the rows.

A chain of shuffle joins reshuffles every row, including all columns joined so far, for each join key. Here the rows
are shuffled once, while they are still narrow. Each dimension row is then sent once to every block that references
its key, which never transfers more copies of it than shuffling the joined rows would.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import named_columns
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import NO_SKEW, SALT_COLUMN, Skew
from starcast.session import get_shuffle_partitions

BLOCK, IS_SPLIT = "_block", "_is_split"

# Below this row count, block partitioning is not worth the overhead.
MIN_ROWS = 100_000
# Approximate maximum number of rows per block. Fewer blocks mean less replication of dimension rows.
MAX_BLOCK_ROWS = 5_000_000
# Use a shuffle hash join instead of a sort-merge join while a block's dimension data is bounded by this size.
MAX_HASHED_BLOCK_BYTES = 256 * 2**20


def should_use_blocks(total: int) -> bool:
    """Return whether ``total`` rows justify block partitioning over one shuffle per non-broadcastable table."""
    return total >= MIN_ROWS


class Blocks:
    """Partitions ``total`` stored rows into ``count`` blocks by ``key``.

    Hot keys are salted by row values across several blocks and flagged with ``IS_SPLIT``. ``marked`` holds the rows
    with their ``BLOCK`` id before the shuffle, and ``rows`` holds them repartitioned to one block per partition.
    """

    def __init__(self, rows: DataFrame, key: str, total: int):
        spark = rows.sparkSession
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        self.key = key
        self.count = parallelism * max(
            math.ceil(total / MAX_BLOCK_ROWS / parallelism), 1
        )
        salted = Skew.probe(rows, [key], self.count).salt_by_values(rows, [key])
        block_expr = f"int(({self.home(key)} + coalesce({SALT_COLUMN}, 0)) % {self.count}) AS {BLOCK}"
        self.marked = salted.selectExpr(
            f"* EXCEPT ({SALT_COLUMN})",
            block_expr,
            f"{SALT_COLUMN} IS NOT NULL AS {IS_SPLIT}",
        )
        self.rows = self.marked.repartitionById(self.count, BLOCK)
        self._block_rows = total / self.count
        self._cached = []

    def home(self, key: str) -> str:
        """Return SQL for a key's block id, or for its first block if the key is salted."""
        return f"int(pmod(xxhash64({key}), {self.count}))"

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the rows and attached dimension data for multiple passes. Lost blocks are recomputed from storage."""
        try:
            self._keep(self.rows)
            yield self
        finally:
            while self._cached:
                self._cached.pop().unpersist()

    def attach(self, rows: DataFrame, *tables: Dimension) -> DataFrame:
        """Left-join tables that share one join key to rows derived from ``self.rows``, without shuffling the rows."""
        small_tables = [table for table in tables if table.fits_broadcast]
        if large_tables := [table for table in tables if not table.fits_broadcast]:
            (key,) = large_tables[0].keys
            key_source = self.rows if self._cached else self.marked
            block_keys = (
                (key_source if key in key_source.columns else rows)
                .select(BLOCK, key)
                .distinct()
            )
            dim_rows = lookup(
                block_keys, *large_tables, skew=NO_SKEW
            ).withColumnsRenamed({BLOCK: "_their_block", key: "_their_key"})
            dim_rows = dim_rows.repartitionById(self.count, "_their_block")
            if self._cached:
                self._keep(dim_rows)
            bytes_per_block = sum(
                table.bytes * min(self._block_rows / max(table.size.rows, 1), 1)
                for table in large_tables
            )
            right = dim_rows.hint(
                "shuffle_hash" if bytes_per_block <= MAX_HASHED_BLOCK_BYTES else "merge"
            )
            join_condition = F.expr(f"{BLOCK} = _their_block AND {key} <=> _their_key")
            rows = rows.join(right, join_condition, "left").drop(
                "_their_block", "_their_key"
            )
        return lookup(rows, *small_tables)

    def sums(self, rows: DataFrame, *extra_keys: str, **terms: str) -> DataFrame:
        """Sum SQL expressions per key over rows derived from ``self.rows``, shuffling only hot keys' partial sums."""
        keys = (self.key, *extra_keys)
        block_sums = rows.groupBy(BLOCK, IS_SPLIT, *keys).agg(
            *named_columns(**{n: f"sum({t})" for n, t in terms.items()})
        )
        hot_key_sums = (
            block_sums.where(IS_SPLIT)
            .groupBy(*keys)
            .agg(*named_columns(**{name: f"sum({name})" for name in terms}))
        )
        return (
            block_sums.where(f"NOT {IS_SPLIT}")
            .drop(BLOCK, IS_SPLIT)
            .unionByName(hot_key_sums)
        )

    def _keep(self, df: DataFrame) -> None:
        self._cached.append(df.persist())
        # Materialise the cache: later plans only see a cached DataFrame's partitioning once it has been computed.
        df.count()
