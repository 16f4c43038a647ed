"""Analysis of the most active users, the most rated movies and their rating matrix."""

import math
from dataclasses import replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.defaults import LAMBDA, SEED
from starcast.functions.sql import array, double, named_columns
from starcast.models.additive import MOVIE, USER, fit_additive_model
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.matrix import SparseMatrix
from starcast.operators.members import ENTITY_KINDS, filter_by_kind, aggregate_by_entity
from starcast.operators.ranking import with_position
from starcast.operators.skew import NO_SKEW, Skew
from starcast.operators.solvers import leading_eigenvectors
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import checkpoint_with_aggregates, materialise

ACTIVE_SHARE = 0.1
HEAVY_HITTER_SHARE = 0.001
CORE_DEGREE = 20
# During k-core pruning, the edge list is rematerialised whenever less than this fraction of it remains.
CORE_RETENTION_THRESHOLD = 0.9
NUM_COMPONENTS = 3
SVD_TOLERANCE = 0.01

_HAS_USER_AND_MOVIE = "user_id IS NOT NULL AND movie_id IS NOT NULL"


def find_heavy_hitters(
    ratings: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the ``kind``, ``id`` and count ``n`` of each entity with at least ``share`` of all ratings.

    A fixed-size frequent-items sketch finds candidates with no false negatives, and a second scan counts
    only those, so the shuffle size doesn't grow with the number of users and movies.
    """
    ids = ratings.selectExpr("user_id", "movie_id")
    # The sketches are merged in a single task, so cap the partition count to bound their number.
    coalesced_ids = ids.coalesce(get_shuffle_partitions(ratings.sparkSession))
    candidates = coalesced_ids.freqItems(ids.columns, share).collect()[0]

    def mask_non_candidates(column: str, frequent_ids: list[int | None]) -> str:
        in_list = (
            ", ".join(
                f"{entity_id}L" for entity_id in frequent_ids if entity_id is not None
            )
            or "NULL"
        )
        return f"IF({column} IN ({in_list}), {column}, NULL) AS {column}"

    candidate_ids = ids.selectExpr(*map(mask_non_candidates, ids.columns, candidates))
    counts, totals = checkpoint_with_aggregates(
        aggregate_by_entity(candidate_ids, n="count(*)"),
        both_kinds="coalesce(sum(n), 0)",
    )
    min_count = math.ceil(
        totals["both_kinds"] // len(ENTITY_KINDS) * Fraction(str(share))
    )
    return counts.where(f"id IS NOT NULL AND n >= {min_count}L")


def find_most_active(
    ratings: DataFrame, share: float = ACTIVE_SHARE
) -> tuple[Dimension, Dimension]:
    """Return the top ``share`` of users and of movies by rating count, with ``user_rank`` and ``movie_rank``."""
    counts, sizes = checkpoint_with_aggregates(
        aggregate_by_entity(ratings, n="count(*)"),
        **{kind: f"count_if(kind = '{kind}')" for kind in ENTITY_KINDS},
    )
    ranked = with_position(counts, "kind", F.desc("n"), "id")

    def select_top(kind: str) -> Dimension:
        offset = sum(size for other_kind, size in sizes.items() if other_kind < kind)
        limit = math.ceil(sizes[kind] * Fraction(str(share)))
        top_entities = filter_by_kind(
            ranked.where(f"position <= {offset + limit}L"), kind, limit
        )
        return top_entities.select(**{f"{kind}_rank": f"position - {offset}L"})

    return select_top("user"), select_top("movie")


def build_active_rating_matrix(
    ratings: DataFrame, share: float = ACTIVE_SHARE
) -> DataFrame:
    """Return the non-empty cells of the rating matrix of the most active users and most rated movies."""
    valid_ratings = ratings.where(_HAS_USER_AND_MOVIE).selectExpr(
        "user_id", "movie_id", "rating"
    )
    active_ratings = lookup(
        valid_ratings, *find_most_active(valid_ratings, share), how="inner"
    )
    cells = active_ratings.groupBy(
        "user_id",
        "movie_id",
        *named_columns(row_index="user_rank", col_index="movie_rank"),
    )
    return cells.agg(*named_columns(n="count(*)", rating="avg(rating)"))


def compute_svd_components(
    ratings: DataFrame,
    num_components: int = NUM_COMPONENTS,
    share: float = ACTIVE_SHARE,
    lam: float = LAMBDA,
    seed: int = SEED,
) -> DataFrame:
    """Compute a truncated SVD of the active rating matrix after removing movie and user effects.

    Returns one row per ``component`` and selected ``movie_id``, with the ``singular_value`` and the
    movie's ``loading``. A lower-rank matrix yields fewer components.
    """
    valid_ratings = ratings.where(_HAS_USER_AND_MOVIE).selectExpr(
        "user_id", "movie_id", "rating"
    )
    model = fit_additive_model(valid_ratings, terms=(MOVIE, USER), lam=lam)
    users, movies = find_most_active(valid_ratings, share)
    scored = model.score(valid_ratings, beside=(users, movies), as_trained=True)
    active_ratings = scored.where("user_rank IS NOT NULL AND movie_rank IS NOT NULL")
    cells = materialise(
        active_ratings.groupBy("user_id", "movie_id").agg(
            *named_columns(value="avg(resid)")
        )
    )
    movie_ids = cells.selectExpr("movie_id").distinct()
    with SparseMatrix(cells, "user_id", "movie_id") as matrix:
        gram_product = partial(matrix.gram_times, rows=users.size.rows)
        eigenvalues, eigenvectors = leading_eigenvectors(
            movie_ids, gram_product, num_components, SVD_TOLERANCE, seed
        )
    singular_values = f"CAST({array(double(math.sqrt(value)) for value in eigenvalues)} AS ARRAY<DOUBLE>)"
    loadings = lookup(movies.frame, eigenvectors, skew=NO_SKEW).selectExpr(
        "movie_id",
        "vector",
        f"posexplode({singular_values}) AS (index, singular_value)",
    )
    return loadings.selectExpr(
        "index + 1 AS component",
        "movie_id",
        "singular_value",
        "coalesce(vector[index], 0D) AS loading",
    )


def find_k_core(ratings: DataFrame, min_degree: int = CORE_DEGREE) -> DataFrame:
    """Find the k-core: the largest user-movie subgraph in which every node has at least ``min_degree`` neighbours.

    Returns one row per node: ``kind``, ``id`` and ``degree``. Low-degree nodes are pruned, alternating
    between users and movies, until none remain. Each iteration processes only the edges of the nodes
    just removed, and the materialised edge list is compacted as the graph shrinks.
    """
    edges = materialise(
        ratings.where(_HAS_USER_AND_MOVIE).selectExpr("user_id", "movie_id").distinct()
    )
    is_low_degree = f"degree < {min_degree}"

    def aggregate_degrees(deltas: DataFrame, key: str) -> Dimension:
        # Nodes removed in an earlier iteration have only negative deltas and must not be pruned again.
        remaining = (
            deltas.groupBy(key)
            .agg(*named_columns(degree="sum(degree)"))
            .where("degree > 0")
        )
        return Dimension.stage(
            remaining,
            key,
            weak=f"count_if({is_low_degree})",
            pairs="coalesce(sum(degree), 0)",
        )

    current_side, other_side = (
        aggregate_degrees(edges.selectExpr(key, "1L AS degree"), key)
        for key in edges.columns
    )
    stored_edge_count = current_side.totals["pairs"]

    def filter_edges(
        edge_df: DataFrame, nodes: Dimension, degrees: Dimension
    ) -> DataFrame:
        counts = degrees.frame.withColumnRenamed("degree", "n")
        return lookup(
            edge_df,
            nodes.select(),
            how="left_semi",
            skew=Skew.from_counts(counts, nodes.keys, stored_edge_count),
        )

    while current_side.totals["weak"] or other_side.totals["weak"]:
        if current_side.totals["weak"]:
            if (
                current_side.totals["pairs"]
                < CORE_RETENTION_THRESHOLD * stored_edge_count
            ):
                edges = materialise(
                    filter_edges(
                        filter_edges(edges, other_side, other_side),
                        current_side,
                        current_side,
                    )
                )
                stored_edge_count = current_side.totals["pairs"]
            removed_edges = filter_edges(
                edges,
                current_side.where(is_low_degree, current_side.totals["weak"]),
                current_side,
            )
            other_side = aggregate_degrees(
                other_side.frame.union(
                    removed_edges.selectExpr(*other_side.keys, "-1L")
                ),
                *other_side.keys,
            )
            current_side = replace(
                current_side.where(f"NOT {is_low_degree}"), totals={"weak": 0}
            )
        current_side, other_side = other_side, current_side

    def select_nodes(side: Dimension) -> DataFrame:
        (key,) = side.keys
        return side.frame.selectExpr(
            f"'{key.removesuffix('_id')}' AS kind", f"{key} AS id", "degree"
        )

    return select_nodes(current_side).union(select_nodes(other_side))
