"""Small report tables with a fixed set of rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starcast.functions.sql import array


def compute_summary_rows(df: DataFrame, struct_exprs: Iterable[str]) -> DataFrame:
    """Return one row per ``struct`` of aggregates, computed in a single scan, even if the input is empty."""
    return df.selectExpr(f"{array(struct_exprs)} AS records").selectExpr(
        "inline(records)"
    )
