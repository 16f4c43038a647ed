"""Keyed merge-on-read tables, stored as a base layer plus delta layers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.sql import named_columns
from starcast.operators.sieve import Sieve
from starcast.session import get_broadcast_threshold
from starcast.sources.sizes import Size

# Maximum number of layers per table, enforced by compaction.
MAX_LAYERS = 8


@dataclass(frozen=True)
class MergeRule:
    """Merge strategy for rows sharing a ``key``: keep the latest, or sum the value columns if ``summed`` is set."""

    key: str
    summed: bool = False

    def merge(self, layers: Sequence[DataFrame], max_delta_rows: float) -> DataFrame:
        """Merge layers, ordered oldest first. ``max_delta_rows`` bounds the total row count of the delta layers."""
        base_df, *deltas = layers
        value_columns = [column for column in base_df.columns if column != self.key]
        if not deltas:
            return base_df
        if self.summed:
            sum_exprs = named_columns(
                **{column: f"sum({column})" for column in value_columns}
            )
            return (
                reduce(DataFrame.unionByName, layers)
                .groupBy(self.key)
                .agg(*sum_exprs)
                .select(*base_df.columns)
            )

        latest_df = deltas[0]
        if len(deltas) > 1:
            indexed_deltas = (
                df.selectExpr("*", f"{index} AS _layer")
                for index, df in enumerate(deltas)
            )
            deltas_df = reduce(DataFrame.unionByName, indexed_deltas)
            latest_df = deltas_df.groupBy(self.key).agg(
                *named_columns(
                    **{column: f"max_by({column}, _layer)" for column in value_columns}
                )
            )
        can_broadcast = not self.shuffles(base_df.sparkSession, max_delta_rows)
        delta_keys_df = latest_df.select(self.key).hint(
            "broadcast" if can_broadcast else "merge"
        )
        if not can_broadcast and (
            key_filter := Sieve.of(latest_df, [self.key], max_delta_rows)
        ):
            base_df, latest_df = key_filter.sift(base_df), key_filter.sift(
                base_df, passing=False
            ).unionByName(latest_df)
        return (
            base_df.join(delta_keys_df, self.key, "left_anti")
            .select(*base_df.columns)
            .unionByName(latest_df)
        )

    def shuffles(self, spark: SparkSession, max_delta_rows: float) -> bool:
        """Return whether merging this many delta rows requires shuffling rows of the base layer."""
        return self.summed or Size(max_delta_rows).in_memory(
            [self.key]
        ) > get_broadcast_threshold(spark)


def count_layers_to_keep(rows: Sequence[int]) -> int:
    """Return how many of the oldest layers to leave uncompacted when adding a layer, given their row counts.

    At ``MAX_LAYERS``, the most recent layers are compacted into the new one, stopping at the first layer over
    twice their combined size. A large base is therefore rewritten only once the deltas reach half its size.
    """
    if len(rows) < MAX_LAYERS:
        return len(rows)
    num_retained = len(rows) - 1
    while num_retained and rows[num_retained - 1] <= 2 * sum(rows[num_retained:]):
        num_retained -= 1
    return num_retained
