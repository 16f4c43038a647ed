"""Exact isotonic regression: fit the non-decreasing function of x that minimises squared error.

Adjacent violators can be pooled in any order, so each task pools one range partition of x. The remaining blocks,
which are few when the data is noisy, are then merged in a tree reduction. No binning is involved.

The fitted map stays distributed and is applied by an equi-join on equal-width cells of x, each of which overlaps
only a few blocks. MLlib's implementation would collect the blocks to the driver and ship them with every task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.functions.sql import double, named_columns
from starcast.kernels.pooling import BLOCK_FIELDS, pool_partition, sum_ties
from starcast.operators.lookup import Dimension, lookup
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import checkpoint
from starcast.sources.sizes import Size

# Number of partitions merged into one at each level of the tree reduction.
FAN_IN = 256
CELLS_PER_BLOCK = 8

_TIES_SCHEMA = "x DOUBLE, n DOUBLE, total DOUBLE"
_BLOCKS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in BLOCK_FIELDS)
_EXTENT_AGGREGATES = {"blocks": "count(*)", "low": "min(low)", "high": "max(high)"}


@dataclass(frozen=True)
class IsotonicMap:
    """A fitted isotonic function, stored as a table of ``blocks`` rows covering ``low`` to ``high``.

    Each row holds the fitted ``value`` of the ``n`` points between its own ``low`` and ``high``. The function is
    linearly interpolated with ``slope`` from there to ``next_low``, and is constant outside the fitted range.
    """

    table: DataFrame
    blocks: int
    low: float | None
    high: float | None

    @classmethod
    def of(cls, table: DataFrame) -> "IsotonicMap":
        """Load the map from a stored table."""
        return cls(
            table, **table.agg(*named_columns(**_EXTENT_AGGREGATES)).first().asDict()
        )

    def apply(self, rows: DataFrame, x: str, output_col: str) -> DataFrame:
        """Add the fitted value at column ``x`` as ``output_col``. It is null if ``x`` is null or the map is empty."""
        if not self.blocks:
            return rows.selectExpr("*", f"{double(None)} AS {output_col}")
        low = double(self.low)
        high = double(self.high)
        num_cells = CELLS_PER_BLOCK * self.blocks

        def cell_index_sql(value: str) -> str:
            return f"floor(({value} - {low}) * {double(num_cells / (self.high - self.low or 1))})"

        overlapping_cells = f"explode(sequence({cell_index_sql('low')}, {cell_index_sql(f'least(next_low, {high})')})) AS _cell"
        block_columns = (
            f"{column} AS _{column}"
            for column in ("low", "high", "next_low", "value", "slope")
        )
        blocks_by_cell = Dimension(
            self.table.selectExpr(overlapping_cells, *block_columns),
            ("_cell",),
            Size(num_cells + self.blocks + 1),
        )
        clamped = rows.selectExpr("*", f"least(greatest({x}, {low}), {high}) AS _x")
        joined = lookup(
            clamped.selectExpr("*", f"{cell_index_sql('_x')} AS _cell"),
            blocks_by_cell,
            how="inner",
        )
        fitted_expr = f"IF({x} IS NULL, NULL, _value + _slope * greatest(_x - _high, 0)) AS {output_col}"
        return joined.where("_x >= _low AND _x < _next_low").selectExpr(
            *rows.columns, fitted_expr
        )


def fit_isotonic(rows: DataFrame, x: str, y: str) -> IsotonicMap:
    """Fit ``y`` on ``x``, both SQL expressions. Rows where either is null or not finite are dropped."""
    points = rows.select(*named_columns(x=f"double({x})", y=f"double({y})"))
    finite_points = points.where(
        f"abs(x) < {double(math.inf)} AND abs(y) < {double(math.inf)}"
    )
    # Pre-aggregate ties per batch and finish within each range partition, so the points are shuffled only once.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partial_sums = finite_points.mapInArrow(sum_ties, _TIES_SCHEMA)
    sums_by_x = (
        partial_sums.repartitionByRange(num_partitions, "x")
        .groupBy("x")
        .agg(*named_columns(n="sum(n)", total="sum(total)"))
    )
    blocks = checkpoint(
        _pool_adjacent_violators(
            sums_by_x.selectExpr("x AS low", "x AS high", "n", "total")
        )
    )
    while (num_partitions := math.ceil(num_partitions / FAN_IN)) > 1:
        blocks = checkpoint(
            _pool_adjacent_violators(blocks.repartitionByRange(num_partitions, "low"))
        )

    final_blocks = _pool_adjacent_violators(blocks.repartition(1)).selectExpr(
        "low", "high", "bigint(n) AS n", "total / n AS value"
    )
    next_low, next_value = (
        f"lead({column}) OVER (ORDER BY low)" for column in ("low", "value")
    )
    interpolation_columns = named_columns(
        next_low=f"coalesce({next_low}, {double(math.inf)})",
        slope=f"coalesce(({next_value} - value) / ({next_low} - high), 0)",
    )
    table = Dimension.stage(
        final_blocks.select("*", *interpolation_columns), **_EXTENT_AGGREGATES
    )
    return IsotonicMap(table.frame, **table.totals)


def _pool_adjacent_violators(blocks: DataFrame) -> DataFrame:
    return blocks.sortWithinPartitions("low").mapInArrow(pool_partition, _BLOCKS_SCHEMA)
