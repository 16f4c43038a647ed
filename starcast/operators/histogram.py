"""Histograms with right-closed bins, including a row for every empty bin.

Rows are counted per bin in parallel. Only the bin counts are aggregated into a single row, to fill in empty bins.
"""

from pyspark.sql import DataFrame

from starcast.functions.numeric import round_stable
from starcast.functions.sql import double, named_columns


def centred_histogram(df: DataFrame, value: str, width: float) -> DataFrame:
    """Count values in bins centred on multiples of ``width``, returning ``bin``, ``centre`` and ``n``."""
    counts = _count_by_bin(
        df, f"ceil({round_stable(f'{value} / {double(width)} - 0.5D')})"
    )
    bins = counts.selectExpr("counts", "explode(sequence(lowest, highest)) AS bin")
    return bins.selectExpr(
        "bin", f"bin * {double(width)} AS centre", "coalesce(counts[bin], 0) AS n"
    )


def relative_frequency_histogram(
    df: DataFrame, value: str, width: float, num_bins: int
) -> DataFrame:
    """Count values in ``num_bins`` bins starting at zero, returning ``bin``, ``low``, ``high``, ``n`` and ``share``.

    The first bin includes zero. Out-of-range values are not counted.
    """
    in_range = df.selectExpr(f"{round_stable(value)} AS x").where(
        f"x >= 0 AND x <= {round_stable(double(width * num_bins))}"
    )
    counts = _count_by_bin(
        in_range, f"greatest(ceil({round_stable(f'x / {double(width)}')}), 1)"
    )
    return counts.selectExpr(
        "counts", "total", f"explode(sequence(1, {num_bins})) AS bin"
    ).selectExpr(
        "bin",
        f"(bin - 1) * {double(width)} AS low",
        f"bin * {double(width)} AS high",
        "coalesce(counts[bin], 0) AS n",
        "try_divide(coalesce(counts[bin], 0), total) AS share",
    )


def _count_by_bin(df: DataFrame, bin_expr: str) -> DataFrame:
    binned = df.groupBy(*named_columns(bin=f"int({bin_expr})")).agg(
        *named_columns(n="count(*)")
    )
    return binned.where("bin IS NOT NULL").selectExpr(
        "map_from_entries(collect_list(struct(bin, n))) AS counts",
        "min(bin) AS lowest",
        "max(bin) AS highest",
        "sum(n) AS total",
    )
