"""Detect hot keys that would overload a task, and salt them to spread their rows."""

import math
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from starcast.functions.sql import double, named_columns
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import checkpoint_with_aggregates

SALT_COLUMN = "_salt"

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_SHARE = 0.25
# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning; all rows are joined.
PROBE_SHARE = 0.01
# Keys with at most this many observed rows are never salted.
MIN_SALT_BUCKET_ROWS = 10
# The most frequent keys justify a separate scan if they cover more than this fraction of the rows.
COMMON_KEY_SHARE = 0.2


@dataclass(frozen=True)
class Skew:
    """The distribution of rows across join keys.

    ``hot`` holds the hash and salt bucket count of each key that is too large for one task. It has
    at most ``1 / SALT_BUCKET_SHARE`` rows per shuffle partition regardless of the data, so it can
    always be broadcast. It is None if there are no hot keys.

    ``counts`` holds each key's ``_hash`` and row count ``n``, if they are known and the input is cheap to rescan.
    """

    hot: DataFrame | None = None
    estimated_rows: float = math.inf
    counts: DataFrame | None = None

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], total: int, most: float = math.inf
    ) -> "Skew":
        """Compute skew from per-key row counts ``n``, which sum to ``total`` and do not exceed ``most``."""
        return cls(_find_hot_keys(counts, hash_keys(counts, keys), total, most))

    @classmethod
    def of_stored_rows(
        cls, counts: DataFrame, keys: Sequence[str], total: int, most: float = math.inf
    ) -> "Skew":
        """Like ``from_counts``, for input that a join may scan twice: once for frequent keys and once for the rest."""
        hashed_counts = counts.selectExpr(f"{hash_keys(counts, keys)} AS _hash", "n")
        return cls(
            _find_hot_keys(hashed_counts, "_hash", total, most), counts=hashed_counts
        )

    @classmethod
    def from_pieces(
        cls, rows: DataFrame, keys: Sequence[str], salt_col: str
    ) -> "Skew | None":
        """Recover skew from rows already salted in ``salt_col``. Return None if any salt is null."""
        grouped = rows.groupBy(*named_columns(_hash=hash_keys(rows, keys)))
        hot_keys, stats = checkpoint_with_aggregates(
            grouped.agg(
                *named_columns(
                    _pieces=f"max({salt_col}) + 1L",
                    uncut=f"count_if({salt_col} IS NULL)",
                )
            ),
            keys="count(*)",
            uncut="coalesce(sum(uncut), 0)",
        )
        return (
            None
            if stats["uncut"]
            else cls(hot_keys.drop("uncut") if stats["keys"] else None)
        )

    @classmethod
    def probe(
        cls, rows: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> "Skew":
        """Estimate skew by sampling only the key columns. ``tasks`` defaults to the shuffle partition count."""
        sampled = rows.selectExpr(f"{hash_keys(rows, keys)} AS _hash").sample(
            PROBE_SHARE, seed=0
        )
        counts, stats = checkpoint_with_aggregates(
            sampled.groupBy("_hash").agg(*named_columns(n="count(*)")),
            total="coalesce(sum(n), 0)",
            most="coalesce(max(n), 0)",
        )
        return cls(
            _find_hot_keys(counts, "_hash", **stats, tasks=tasks),
            stats["total"] / PROBE_SHARE,
        )

    def commonest(self, limit: float) -> DataFrame | None:
        """Return the hashes of up to ``limit`` most frequent keys, or None if they are unknown or cover too few rows."""
        if self.counts is None or limit < 1:
            return None
        # Safe to collect: there are at most sqrt(2 * rows) distinct per-key counts.
        histogram = sorted(self.counts.groupBy("n").count().collect(), reverse=True)
        top_bins = histogram[
            : bisect(list(accumulate(num_keys for _, num_keys in histogram)), limit)
        ]
        if sum(n * num_keys for n, num_keys in top_bins) <= COMMON_KEY_SHARE * sum(
            n * num_keys for n, num_keys in histogram
        ):
            return None
        return self.counts.where(f"n >= {top_bins[-1].n}").select("_hash")

    def salt(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """If any key is hot, add a column assigning each row to one of its key's salt buckets.

        The salt depends on a row's integer columns and input partition, never on row order or rounding.
        This spreads even duplicate rows and keeps the assignment deterministic across task retries.
        """
        integer_cols = [
            f"`{column.name}`"
            for column in rows.schema
            if isinstance(column.dataType, IntegralType)
        ]
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *integer_cols])})"
        return self._with_salt(
            rows, keys, f"IF(_pieces IS NULL, 0, pmod({row_hash}, _pieces))"
        )

    def salt_by_values(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Salt by key and numeric values only, so the result is stable across scans. Non-hot keys get a null salt."""
        if self.hot is None:
            return rows.selectExpr("*", f"bigint(NULL) AS {SALT_COLUMN}")
        numeric_cols = [
            f"`{column.name}`"
            for column in rows.schema
            if isinstance(column.dataType, NumericType)
        ]
        return self._with_salt(
            rows, keys, f"pmod(xxhash64({', '.join([*keys, *numeric_cols])}), _pieces)"
        )

    def replicate(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """If any key is hot, replicate each row of ``table`` once per salt value of its key."""
        return self._with_salt(
            table, keys, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
        )

    def cluster(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key, spreading each hot key across several partitions."""
        salt_cols = [] if self.hot is None else [SALT_COLUMN]
        return self.salt(rows, keys).repartition(*keys, *salt_cols).drop(SALT_COLUMN)

    def _with_salt(
        self, frame: DataFrame, keys: Sequence[str], salt_expr: str
    ) -> DataFrame:
        if self.hot is None:
            return frame
        joined = frame.join(
            self.hot.hint("broadcast"),
            F.expr(f"{hash_keys(frame, keys)} = _hash"),
            "left",
        )
        return joined.selectExpr(
            "* EXCEPT (_hash, _pieces)", f"{salt_expr} AS {SALT_COLUMN}"
        )


# For input known to have no hot keys, such as the result of an aggregation.
NO_SKEW = Skew()


def filter_by_key_hashes(
    frame: DataFrame, keys: Sequence[str], hashes: DataFrame, wanted: bool = True
) -> DataFrame:
    """Keep rows whose key hash is in ``hashes`` (from ``Skew.commonest``), or exclude them if ``wanted`` is False."""
    join_condition = F.expr(f"{hash_keys(frame, keys)} = _hash")
    return frame.join(
        hashes.hint("broadcast"), join_condition, "left_semi" if wanted else "left_anti"
    )


def _find_hot_keys(
    counts: DataFrame, key_hash: str, total: int, most: float, tasks: int | None = None
) -> DataFrame | None:
    bucket_size = max(
        total
        * SALT_BUCKET_SHARE
        / (tasks or get_shuffle_partitions(counts.sparkSession)),
        MIN_SALT_BUCKET_ROWS,
    )
    if most <= bucket_size:
        return None
    # Deduplicate by hash, because adjacent ids above 2**53 collide when cast to double.
    grouped = (
        counts.where(f"n > {double(bucket_size)}")
        .repartition(1)
        .groupBy(*named_columns(_hash=key_hash))
    )
    return grouped.agg(*named_columns(_pieces=f"ceil(max(n) / {double(bucket_size)})"))


def hash_keys(frame: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL hash of the join keys that matches on both sides, even if their numeric types differ."""
    key_exprs = (
        f"double({key})" if isinstance(frame.schema[key].dataType, NumericType) else key
        for key in keys
    )
    return f"xxhash64({', '.join(key_exprs)})"
