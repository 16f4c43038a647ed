"""Helpers for joining spans back to their documents and merging overlapping spans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.arrays import interval_mask, flatten_lists, find_true_runs
from starcast.llm.corpus import ROW_KEY

SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"
TOTAL_SPAN_LENGTH = (
    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
)


def with_spans(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a ``spans`` array column with each text's rows from ``spans_df``, or null if it has none."""
    span_lists_df = spans_df.groupBy(*ROW_KEY).agg(
        *named_columns(spans="collect_list(struct(start, stop))")
    )
    return texts_df.join(span_lists_df.hint("merge"), list(ROW_KEY), "left")


def merge_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the words or bytes covered by any span, and each row's merged spans in sorted order."""
    spans, counts = flatten_lists(span_lists)
    row_offsets = np.repeat(offsets[:-1], counts)
    in_span = interval_mask(
        offsets[-1],
        row_offsets + spans.field("start").to_numpy(),
        row_offsets + spans.field("stop").to_numpy(),
    )
    starts, stops = find_true_runs(in_span, offsets)
    list_offsets = np.searchsorted(starts, offsets)
    row_offsets = np.repeat(offsets[:-1], np.diff(list_offsets))
    bounds = [(bound - row_offsets).astype(np.int32) for bound in (starts, stops)]
    return in_span, pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )
