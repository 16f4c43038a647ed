"""Find each user's top unrated movies in a shared ranking. Exact, and linear in the number of ratings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import round_stable
from starcast.functions.sql import named_columns
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.ranking import with_position
from starcast.sources.scratch import checkpoint

# The head of a ranking holds this many candidates beyond the top k, which is enough for nearly every user.
HEAD_BUFFER_SIZE = 54

# The full-ranking fallback groups positions into blocks that fit a BIGINT bitmask, one bit per movie.
_BLOCK_SIZE = 64


def get_top_unrated(
    users: DataFrame, candidates: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    """Return up to ``k`` unrated movies per user, with ``place``, ``movie_id`` and ``appeal``.

    ``users`` has one row per ``user_id``, with its ``ranking`` id and any fixed-width columns to pass
    through. ``candidates`` has the ``movie_id`` and ``appeal`` score of each ranking's movies. Scores are
    compared at nine decimals, with ties broken by the lower id. ``rated`` has the user-movie pairs to exclude.
    """
    if k < 1:
        raise ValueError(f"A list needs at least one place, not {k}")
    head_size = k + HEAD_BUFFER_SIZE
    rated = rated.selectExpr("user_id", "movie_id").dropna()
    # Spark applies this limit within each task, before the shuffle.
    position = f"row_number() OVER (PARTITION BY ranking ORDER BY {round_stable('appeal')} DESC, movie_id) AS position"
    head = Dimension.stage(
        candidates.selectExpr("*", position).where(f"position <= {head_size}"),
        "movie_id",
    )
    entries = "sort_array(collect_list(struct(position, movie_id, appeal)))"
    head_arrays = head.frame.groupBy("ranking").agg(
        *named_columns(ids=f"{entries}.movie_id", appeals=f"{entries}.appeal")
    )

    rated_in_head = lookup(rated, head.select(), how="left_semi")
    rated_by_user = rated_in_head.groupBy("user_id").agg(
        *named_columns(taken="collect_set(movie_id)")
    )
    unrated_ids = f"slice(array_except(ids, coalesce(taken, array())), 1, {k})"
    head_results = lookup(
        users.join(rated_by_user, "user_id", "left"),
        Dimension.stage(head_arrays, "ranking"),
        how="inner",
    ).selectExpr(
        *users.columns,
        f"transform({unrated_ids}, id -> struct(id AS movie_id, appeals[array_position(ids, id) - 1] AS appeal)) AS entries",
        f"size({unrated_ids}) < {k} AND size(ids) = {head_size} AS is_keen",
    )
    staged = Dimension.stage(head_results, "user_id", keen="count_if(is_keen)")
    top_unrated = staged.frame.where("NOT is_keen").selectExpr(
        *users.columns, "posexplode(entries)"
    )
    top_unrated = top_unrated.selectExpr(*users.columns, "pos + 1 AS place", "col.*")
    if not staged.totals["keen"]:
        return top_unrated
    fallback_users = staged.where("is_keen", staged.totals["keen"]).select(
        *(name for name in users.columns if name != "user_id")
    )
    return top_unrated.unionByName(
        _get_unrated_from_full_ranking(fallback_users, candidates, rated, k)
    )


def _get_unrated_from_full_ranking(
    users: Dimension, candidates: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    """Search the full ranking for users who have fewer than ``k`` unrated movies in its head."""
    relevant_candidates = lookup(
        candidates,
        Dimension.stage(users.frame.select("ranking").distinct(), "ranking"),
        how="left_semi",
    )
    ordered = with_position(
        relevant_candidates,
        "ranking",
        F.expr(round_stable("appeal")).desc(),
        "movie_id",
    )
    offsets = Dimension.stage(
        ordered.groupBy("ranking").agg(*named_columns(start="min(position)")), "ranking"
    )
    ranked = Dimension.stage(
        lookup(ordered, offsets).selectExpr(
            "ranking", "movie_id", "appeal", "position - start AS position"
        )
    )
    positions = ranked.keyed_by("ranking", "movie_id").select("position")
    rated_positions = lookup(
        lookup(rated, users.select("ranking"), how="inner"), positions, how="inner"
    )
    gaps = lookup(
        _find_first_gaps(checkpoint(_find_blocks_with_gaps(rated_positions, k)), k),
        users,
        how="inner",
    )
    return lookup(gaps, ranked.keyed_by("ranking", "position"), how="inner").drop(
        "position"
    )


def _find_blocks_with_gaps(rated_positions: DataFrame, k: int) -> DataFrame:
    """Return each user's first blocks that contain unrated positions, with a ``taken`` bitmask of rated movies.

    The top ``k`` is complete after at most ``ceil(k / _BLOCK_SIZE)`` fully unrated blocks, so it is enough to
    check that many blocks from the start and after each block in which the user rated a movie.
    """
    bitmask_agg = named_columns(
        taken=f"bit_or(shiftleft(1L, int(position % {_BLOCK_SIZE})))"
    )
    rated_blocks = rated_positions.groupBy(
        "user_id", *named_columns(block=f"position DIV {_BLOCK_SIZE}")
    ).agg(*bitmask_agg)
    lookahead = math.ceil(k / _BLOCK_SIZE)
    lookahead_blocks = f"explode(concat(sequence(0L, {lookahead - 1}L), sequence(block + 1, block + {lookahead})))"
    grouped = rated_blocks.union(
        rated_blocks.selectExpr("user_id", lookahead_blocks, "0L")
    ).groupBy("user_id", "block")
    blocks = grouped.agg(*named_columns(taken="bit_or(taken)")).where("~taken != 0")
    window_spec = "PARTITION BY user_id ORDER BY block"
    # Every remaining block has at least one gap, so k blocks per user are enough.
    first_blocks = blocks.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS nth"
    ).where(f"nth <= {k}")
    return first_blocks.selectExpr(
        "*",
        f"sum(bit_count(~taken)) OVER ({window_spec}) - bit_count(~taken) AS free_before",
    )


def _find_first_gaps(blocks: DataFrame, k: int) -> DataFrame:
    """Return the ``place`` and ``position`` of each user's first ``k`` unrated movies within the given blocks."""
    last_bit = f"least({k} + bit_count(taken), {_BLOCK_SIZE}) - 1"
    bits = blocks.where(f"free_before < {k}").selectExpr(
        "*", f"explode(sequence(0, {last_bit})) AS bit"
    )
    gaps = bits.where("getbit(taken, bit) = 0").selectExpr(
        "user_id",
        f"int(free_before + bit_count(shiftleft(~taken, {_BLOCK_SIZE - 1} - bit))) AS place",
        f"block * {_BLOCK_SIZE} + bit AS position",
    )
    return gaps.where(f"place <= {k}")
