"""Item-item nearest neighbours by cosine similarity of the additive model's residuals.

The similarities are a sparse matrix times its transpose, computed block by block. Movies are hash-partitioned into
chunks, which are checkpointed once, and each task reads two chunks. It sums their products in memory and emits only
the top-k candidate pairs. The products, which far outnumber the ratings, are therefore never shuffled or written.
"""

import math

from pyspark.sql import DataFrame

from starcast.functions.numeric import round_stable
from starcast.functions.sql import array, named_columns, struct
from starcast.kernels.cosines import (
    CHUNK_SCHEMA,
    PAIR_SCHEMA,
    find_top_k_pairs,
    pack_chunk,
)
from starcast.models.additive import AdditiveModel
from starcast.models.recommend import LIST_LENGTH
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import Skew
from starcast.sources.scratch import checkpoint, materialise, releasing_shuffles

MIN_COMMON_USERS = 5
# Approximate limits on movies and matrix cells per chunk. A movie with over half the cell limit is split by user.
CHUNK_MOVIES = 2**17
CHUNK_CELLS = 3_000_000
# Minimum chunk size when using smaller chunks to keep all cores busy.
MIN_CHUNK_CELLS = 50_000
# Users with more movies than this in a chunk are worth deferring, which avoids computing most of their products.
NUM_POPULAR_MOVIES = 512


def find_similar_movies(
    model: AdditiveModel,
    ratings: DataFrame,
    catalogue: Dimension,
    top_k: int = LIST_LENGTH,
    min_common: int = MIN_COMMON_USERS,
) -> DataFrame:
    """Return the ``top_k`` nearest neighbours of each movie in the catalogue.

    The columns are ``movie_id``, ``place``, ``similar_id``, ``n_common`` and ``similarity``. A movie's vector holds
    each user's mean residual, and ``similarity`` is the cosine of the two full vectors. Neighbours must have a positive
    similarity and at least ``min_common`` users in common. Results are exact, and ties go to the lower id.
    """
    if top_k < 1 or min_common < 1:
        raise ValueError(
            "A list needs at least one place, and neighbours at least one common user"
        )
    scored = model.score(
        ratings.where("user_id IS NOT NULL"),
        catalogue,
        beside=[catalogue.select(listed="true")],
    )
    mean_residuals = (
        scored.where("listed")
        .groupBy("user_id", "movie_id")
        .agg(*named_columns(value=round_stable("avg(resid)")))
    )
    with releasing_shuffles(ratings.sparkSession):
        chunks = _partition_into_chunks(materialise(mean_residuals), min_common)
    left = chunks.toDF("first", "left")
    right = chunks.toDF("second", "right")
    chunk_pairs = left.crossJoin(right.hint("shuffle_replicate_nl")).where(
        "first <= second"
    )
    candidates = materialise(
        chunk_pairs.mapInArrow(
            lambda batches: find_top_k_pairs(batches, top_k, min_common), PAIR_SCHEMA
        )
    )

    partial_sums = candidates.where("is_part").groupBy(
        *named_columns(low="least(a, b)", high="greatest(a, b)")
    )
    merged_sums = partial_sums.agg(
        *named_columns(n="sum(n)", dot="sum(dot)", norms="max(norms)")
    )
    pairs = candidates.where("NOT is_part").drop("is_part").union(merged_sums)
    similarities = pairs.where(f"n >= {min_common} AND dot > 0").selectExpr(
        f"inline({array([struct(movie_id='a', similar_id='b'), struct(movie_id='b', similar_id='a')])})",
        "n AS n_common",
        f"{round_stable('dot / norms')} AS similarity",
    )
    rank_expr = "row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS place"
    ranked = similarities.where("similarity > 0").selectExpr(
        "movie_id", rank_expr, "similar_id", "n_common", "similarity"
    )
    return ranked.where(f"place <= {top_k}")


def _partition_into_chunks(cells: DataFrame, min_common: int) -> DataFrame:
    """Pack the matrix cells into checkpointed ``CHUNK_SCHEMA`` rows, one chunk per partition."""
    split_size = CHUNK_CELLS // 2
    movie_stats = cells.groupBy("movie_id").agg(
        *named_columns(n="count(*)", norm="sqrt(sum(value * value))")
    )
    movies = Dimension.stage(
        movie_stats,
        "movie_id",
        total="coalesce(sum(n), 0)",
        large=f"count_if(n > {split_size})",
    )
    n_cells = movies.totals["total"]
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    chunks_for_parallelism = min(
        n_cells // MIN_CHUNK_CELLS, math.ceil(math.sqrt(2 * n_cores))
    )
    n_chunks = max(
        math.ceil(n_cells / CHUNK_CELLS),
        math.ceil(movies.size.rows / CHUNK_MOVIES),
        chunks_for_parallelism,
        1,
    )

    large_movies = movies.where(f"n > {split_size}", movies.totals["large"])
    split_counts = large_movies.select("norm", pieces=f"ceil(n / {split_size})")
    joined = lookup(
        cells,
        split_counts,
        skew=Skew.from_counts(large_movies.frame, large_movies.keys, n_cells),
    )
    chunk_expr = f"int((pmod(xxhash64(movie_id), {n_chunks}) + pmod(xxhash64(user_id), coalesce(pieces, 1))) % {n_chunks})"
    with_chunk = joined.select(
        *named_columns(
            chunk=chunk_expr, user_id="bigint(user_id)", movie_id="bigint(movie_id)"
        ),
        "value",
        "norm",
    )
    by_chunk = with_chunk.repartitionById(n_chunks, "chunk").groupBy("chunk")
    heavy_user_threshold = NUM_POPULAR_MOVIES
    return checkpoint(
        by_chunk.applyInArrow(
            lambda table: pack_chunk(table, min_common, heavy_user_threshold),
            CHUNK_SCHEMA,
        )
    )
