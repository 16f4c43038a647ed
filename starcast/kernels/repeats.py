"""Map-side deduplication of rows before a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def deduplicate_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``key``, so a hot key can't overload the task that holds its state."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])
