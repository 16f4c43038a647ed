"""Rank and number rows without moving them all to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import array, named_columns
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import checkpoint_with_aggregates, materialise

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33
# A content id is a hash bucket in the high bits and a running count in the low bits.
_BUCKET_BITS = 20
_COUNT_BITS = 43
# Duplicate groups larger than this are split into chunks and exploded by several tasks.
COPIES_PER_CHUNK = 10_000


def get_top_k(
    df: DataFrame, k: int, by: str, ties: str, largest: bool = True
) -> DataFrame:
    """Return the ``k`` rows with the largest or smallest numeric ``by``, with a 1-based ``place`` as first column.

    Ties are broken by ascending ``ties``, and nulls sort last. Each task keeps only its top ``k`` rows,
    and only the final ``k`` are aggregated to be numbered.
    """
    sort_keys = [f"{by} IS NULL", f"-{by}" if largest else by, f"{ties} IS NULL", ties]
    top_rows = df.orderBy(*map(F.expr, sort_keys)).limit(k)
    collected = top_rows.selectExpr(
        f"sort_array(collect_list(struct({', '.join(sort_keys)}, struct(*) AS entry))) AS entries"
    )
    return collected.selectExpr("posexplode(entries.entry)").selectExpr(
        "pos + 1 AS place", "col.*"
    )


def sample_by_hash(
    df: DataFrame, hash_expr: str, sample_size: int, rows: int
) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the lowest 64-bit ``hash_expr``.

    ``rows`` is the row count of ``df``. A plain top-k would collect ``sample_size`` rows from every task.
    Hashes are uniformly distributed, so rows far above the expected cutoff are filtered out first.
    """
    fraction = min((2 * sample_size + 50) / max(rows, 1), 1)
    candidates = df.where(f"{hash_expr} <= {round(fraction * 2**64) - 2**63 - 1}L")
    return candidates.orderBy(F.expr(hash_expr), *df.columns).limit(sample_size)


def with_position(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a global, 1-based row number as ``position``.

    Rows are sorted into range partitions and numbered within each. Only one count per partition is
    collected, to compute the partition offsets.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _row"),
        compact=True,
    )
    partition_id = f"int(shiftright(_row, {_ROW_BITS}))"
    counts = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    offset_expr = f"{array(f'{offset}L' for offset in offsets)}[{partition_id}]"
    return sorted_df.selectExpr(
        "*", f"{offset_expr} + (_row & {2**_ROW_BITS - 1}L) AS position"
    ).drop("_row")


def with_content_ids(
    df: DataFrame, id_col: str, columns: list[str], copies: str = "1"
) -> DataFrame:
    """Return ``columns`` with a unique id that doesn't depend on row order or partitioning.

    Each input row represents ``copies`` rows. Duplicates are counted first, and each group gets a
    contiguous id range within its hash bucket, so heavily duplicated rows cannot overload a task.
    """
    columns_sql = ", ".join(columns)
    groups = df.groupBy(*columns).agg(*named_columns(_copies=f"sum({copies})"))
    bucketed = groups.selectExpr(
        "*", f"pmod(xxhash64({columns_sql}), {2**_BUCKET_BITS}L) AS _bucket"
    )
    running_count = f"sum(_copies) OVER (PARTITION BY _bucket ORDER BY {columns_sql} ROWS UNBOUNDED PRECEDING)"
    id_ranges, metrics = checkpoint_with_aggregates(
        bucketed.selectExpr(
            *columns,
            "_copies",
            f"shiftleft(_bucket, {_COUNT_BITS}) + {running_count} AS _last",
        ),
        longest="coalesce(max(_copies), 0)",
    )
    if metrics["longest"] > COPIES_PER_CHUNK:
        id_ranges = id_ranges.where(f"_copies <= {COPIES_PER_CHUNK}").unionByName(
            _split_large_duplicate_groups(id_ranges, columns)
        )
    return id_ranges.selectExpr(
        f"explode(sequence(_last - _copies + 1, _last)) AS {id_col}", *columns
    )


def _split_large_duplicate_groups(
    id_ranges: DataFrame, columns: list[str]
) -> DataFrame:
    chunks = id_ranges.where(f"_copies > {COPIES_PER_CHUNK}").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK}L)) AS _skipped"
    )
    return chunks.selectExpr(
        *columns,
        f"least(_copies - _skipped, {COPIES_PER_CHUNK}L) AS _copies",
        "_last - _skipped AS _last",
    ).repartition(get_shuffle_partitions(id_ranges.sparkSession), "_last")
