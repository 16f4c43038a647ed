"""Shared Spark helpers for the corpus operators: row keys, materialization and skew-safe grouping."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starcast.functions.sql import named_columns
from starcast.llm.arrays import slice_batches
from starcast.operators.lookup import Dimension, join_salted, lookup
from starcast.operators.skew import NO_SKEW, SALT_BUCKET_SHARE, Skew
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import materialise, releasing_shuffles
from starcast.sources.sizes import Size

# Results are joined back to a row on its id and a checksum of its text, so rows that
# accidentally share an id never get each other's results unless their text is identical.
ROW_KEY = ("doc_id", "checksum")
TEXT = "coalesce(string(text), '')"

_ROW_KEY_EXPRS = ("bigint(doc_id) AS doc_id", f"hash({TEXT}) AS checksum")
_LARGE_GROUP_THRESHOLD = 100
# Ratio of the maximum split size of a hot group to the smallest split worth creating.
_SPLIT_SIZE_RATIO = 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21


def with_row_key(docs: DataFrame, **columns: str) -> DataFrame:
    """Select each document's row key, plus additional columns given as SQL expressions."""
    return docs.select(*map(F.expr, _ROW_KEY_EXPRS), *named_columns(**columns))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's row key, and its text as UTF-8 bytes in ``body``."""
    return with_row_key(docs, body=f"binary({TEXT})")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each document's row key, and nest its columns in the struct ``original`` to avoid name collisions."""
    return with_row_key(docs, original="struct(*)")


def attach(
    rows: DataFrame, table: Dimension, how: str = "left", skew: Skew = NO_SKEW
) -> DataFrame:
    """Join a table that grows with the corpus. Unlike ``lookup``, this always shuffles both sides."""
    return join_salted(skew.salt(rows, table.keys), [table], how, skew)


def exclude_rows(docs: DataFrame, excluded: DataFrame, rare: bool = False) -> DataFrame:
    """Anti-join the documents against ``excluded`` on the row key, preserving all their columns.

    If ``rare`` is set and the excluded keys are small enough to broadcast, the documents are not shuffled.
    """
    keys = stored(excluded.select(*ROW_KEY), *ROW_KEY)
    join_fn = lookup if rare else attach
    return join_fn(select_keyed_rows(docs), keys, how="left_anti", skew=NO_SKEW).select(
        "original.*"
    )


def rename_columns_by_position(docs: DataFrame) -> DataFrame:
    """Rename every column except ``text`` by its position to avoid name collisions."""
    return docs.toDF(
        *(
            "text" if name.lower() == "text" else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 2 MB, unless the session already sets a limit.

    Spark's default suits short rows. With text, a batch reaches 64 MB and is held several times off-heap, in both
    the JVM and Python. The setting is not restored, because evaluation is lazy. It does not affect results.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def with_computed_columns(
    docs: DataFrame,
    body_expr: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Add the columns that ``compute`` derives from batches of the SQL expression ``body_expr``, without a shuffle.

    Existing columns with the same name as a result are replaced. If ``body_expr`` is just ``TEXT``, a string column
    is passed through unchanged, including nulls, so that it is serialized to Python only once.
    """
    limit_arrow_batch_size(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    rows = rename_columns_by_position(docs)
    passthrough_fields = {
        field: name
        for field, name in zip(rows.schema, docs.columns)
        if name.lower() not in result_schema.names
    }
    output_schema = StructType([*passthrough_fields, *result_schema])
    passthrough_cols = [field.name for field in passthrough_fields]

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *compute(batch["body"])],
                output_schema.names,
            )

    if body_expr == TEXT and rows.schema["text"].dataType == StringType():
        input_df = rows.select(*passthrough_cols).withColumnRenamed("text", "body")
    else:
        input_df = rows.select(*passthrough_cols, *named_columns(body=body_expr))
    return input_df.mapInArrow(append_columns, output_schema).toDF(
        *passthrough_fields.values(), *result_schema.names
    )


def stored(frame: DataFrame, *keys: str, **totals: str) -> Dimension:
    """Materialize a DataFrame to shared storage, observing its size and the SQL aggregates ``totals`` during the write.

    This truncates the lineage, so losing an executor never recomputes earlier steps, and the step's
    shuffle files are released immediately.
    """
    limit_arrow_batch_size(frame.sparkSession)
    observation = Observation()
    with releasing_shuffles(frame.sparkSession):
        table = materialise(
            frame.observe(
                observation, *named_columns(**Size.aggregates(frame), **totals)
            )
        )
    metrics = observation.get
    return Dimension(
        table, keys, Size.from_totals(metrics), {name: metrics[name] for name in totals}
    )


def materialize_group_counts(groups: DataFrame, *keys: str) -> tuple[Dimension, Skew]:
    """Materialize a table with one row per key and its row count ``n``, and detect the hot keys."""
    table = stored(
        groups, *keys, total="coalesce(sum(n), 0)", most="coalesce(max(n), 0)"
    )
    return table, Skew.from_counts(table.frame, keys, **table.totals)


def compute_split_size(table: Dimension, total: int, max_size: int) -> int:
    """Return the work per split of a hot group: a fraction of one partition's share of ``total``, up to ``max_size``."""
    target_size = (
        SALT_BUCKET_SHARE * total / get_shuffle_partitions(table.frame.sparkSession)
    )
    return math.ceil(min(max(target_size, max_size / _SPLIT_SIZE_RATIO), max_size))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: str
) -> DataFrame:
    """Add the group size ``n`` and SQL ``aggregates`` to each row, keeping only groups that satisfy ``having``.

    Unlike a window function, this never moves a whole group into one task. It scans ``rows`` twice.
    """
    totals = rows.groupBy(*keys).agg(*named_columns(n="count(*)", **aggregates))
    # Rows of filtered-out groups are still shuffled, so large groups must be included in hot key detection.
    groups, skew = materialize_group_counts(
        totals.where(f"({having}) OR n > {_LARGE_GROUP_THRESHOLD}"), *keys
    )
    return attach(rows, groups.where(having), "inner", skew)
