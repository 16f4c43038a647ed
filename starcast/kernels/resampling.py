"""Poisson bootstrap: each row gets a Poisson(1) weight in each resample."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The Poisson(1) CDF, scaled to the uint64 range. The probability of exceeding 17 is below double precision.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(17)]) * 2.0**64
).astype(np.uint64)


def compute_bootstrap_sums(
    batches: Iterable[pa.RecordBatch], num_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count ``n`` and sum ``total`` of ``value`` per ``resample``. Resample 0 is unweighted.

    A row's weights depend only on its random seed in the ``lot`` column, so they are independent of partitioning.
    """
    sums = np.zeros((num_resamples + 1, 2))
    for batch in batches:
        rng_states = batch["lot"].to_numpy().view(np.uint64)
        terms = np.column_stack([np.ones(len(batch)), batch["value"].to_numpy()])
        sums[0] += terms.sum(axis=0)
        for resample in range(1, num_resamples + 1):
            # Advance Knuth's 64-bit linear congruential generator. The high bits determine the weight.
            rng_states = rng_states * np.uint64(6364136223846793005) + np.uint64(
                1442695040888963407
            )
            sums[resample] += _POISSON_CDF_THRESHOLDS.searchsorted(rng_states) @ terms
    yield pa.record_batch(
        {"resample": np.arange(num_resamples + 1), "n": sums[:, 0], "total": sums[:, 1]}
    )
