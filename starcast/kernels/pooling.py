"""The pool adjacent violators algorithm (PAVA) for isotonic regression, run within one task.

A *block* is an interval of x from ``low`` to ``high``, with the count ``n`` and sum ``total`` of its values.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_FIELDS = ("low", "high", "n", "total")


def sum_ties(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch of points by ``x``, yielding the count ``n`` and sum ``total`` of ``y``."""
    for batch in batches:
        x, group_idx = np.unique(batch["x"].to_numpy() + 0.0, return_inverse=True)
        total = np.bincount(group_idx, batch["y"].to_numpy()).astype(float)
        yield pa.record_batch(
            {"x": x, "n": np.bincount(group_idx).astype(float), "total": total}
        )


def pool_adjacent_violators(blocks: np.ndarray) -> np.ndarray:
    """Merge adjacent blocks until their means are strictly increasing. Expects one block per row, sorted ascending."""
    while len(blocks) > 1:
        low, high, n, total = blocks.T
        first_idx = np.flatnonzero(
            np.append(True, total[:-1] * n[1:] < total[1:] * n[:-1])
        )
        last_idx = np.append(first_idx[1:], len(blocks)) - 1
        blocks = np.column_stack(
            [
                low[first_idx],
                high[last_idx],
                np.add.reduceat(n, first_idx),
                np.add.reduceat(total, first_idx),
            ]
        )
        # Each vectorized pass halves noisy data, but an outlier would need one pass per block it absorbs,
        # so switch to the stack-based loop once progress slows.
        if 8 * len(blocks) > 7 * len(n):
            break
    pooled = []
    for low, high, n, total in blocks.tolist():
        while pooled and pooled[-1][3] * n >= total * pooled[-1][2]:
            low, _, prev_n, prev_total = pooled.pop()
            n, total = n + prev_n, total + prev_total
        pooled.append((low, high, n, total))
    return np.array(pooled).reshape(-1, len(BLOCK_FIELDS))


def pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run PAVA over a sorted partition batch by batch, keeping only the pooled blocks in memory."""
    pooled = np.empty((0, len(BLOCK_FIELDS)))
    for batch in batches:
        pooled = pool_adjacent_violators(
            np.vstack(
                [
                    pooled,
                    np.column_stack([batch[name].to_numpy() for name in BLOCK_FIELDS]),
                ]
            )
        )
    yield pa.record_batch(dict(zip(BLOCK_FIELDS, pooled.T.copy())))
