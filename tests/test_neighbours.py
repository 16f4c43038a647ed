"""Nearest neighbours are exact however movies are chunked, and intermediate dot products stay local to each task."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.kernels import cosines


@pytest.mark.parametrize("busy_movies", [0, 1000])
def test_task_returns_only_top_k_pairs(busy_movies):
    values = np.random.default_rng(3).normal(size=(8, 400))
    user_ids, movie_ids = np.indices(values.shape).reshape(2, -1)
    columns = {
        "user_id": user_ids,
        "movie_id": movie_ids,
        "value": values.ravel(),
        "norm": pa.nulls(values.size, pa.float64()),
    }
    (chunk,) = cosines.pack_chunk(
        pa.table({"chunk": 0 * user_ids, **columns}), 5, busy_movies
    ).to_batches()
    (top_pairs,) = cosines.find_top_k_pairs(
        [pa.record_batch(chunk.columns * 2, list("wxyz"))], 3, 5
    )

    unit_vectors = values / np.linalg.norm(values, axis=0)
    nearest = np.argsort(-unit_vectors.T @ unit_vectors, axis=1)[:, 1:4].tolist()
    expected = {
        (min(a, b), max(a, b))
        for a, neighbours in enumerate(nearest)
        for b in neighbours
    }
    a, b = (top_pairs[name].to_pylist() for name in "ab")
    assert sorted(zip(a, b)) == sorted(expected) and set(
        top_pairs["n"].to_pylist()
    ) == {8}
    assert top_pairs["dot"].to_pylist() == pytest.approx((values.T @ values)[a, b])
