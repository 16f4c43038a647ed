"""Incremental updates of movie and user effects from a stream of ratings and corrections.

A message is applied only if it is the latest for its rating. Its values are added to the running totals, and those
of the version it supersedes are retracted. Totals are therefore unaffected by ordering, batching or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.defaults import LAMBDA
from starcast.functions.numeric import is_on_scale, round_stable, shrink_mean
from starcast.functions.sql import double
from starcast.models.additive import MOVIE, USER, AdditiveModel
from starcast.operators.lookup import lookup
from starcast.sources.store import Store, Version
from starcast.streaming.batches import update_running_totals
from starcast.streaming.versions import follow_changes, follow_log


def start_movie_effects(
    feed_df: DataFrame,
    ratings_df: DataFrame,
    store: Store,
    lam: float = LAMBDA,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each movie's rating count and sum. The log ``ratings_df`` is read only to bootstrap a new store."""

    def apply_changes(changes_df: DataFrame, version: Version) -> None:
        version.notes["lam"] = lam
        update_running_totals(
            store,
            version,
            "movies",
            changes_df.selectExpr("movie_id", "sign AS n", "sign * rating AS total"),
        )

    return follow_log(feed_df, ratings_df, store, apply_changes, every)


def read_movie_effects(store: Store) -> DataFrame:
    """Return the current ``n``, ``avg_rating`` and ``b_i`` for each ``movie_id``.

    Effects are computed on read because they all depend on the global mean, which changes with every rating.
    """
    version = store.current()
    movies_df = version.read("movies").where("n > 0")
    (mu,) = movies_df.selectExpr("sum(total) / sum(n)").first()
    effect_expr = shrink_mean(f"total / n - {double(mu)}", "n", version.notes["lam"])
    return movies_df.selectExpr(
        "movie_id",
        "n",
        "total / n AS avg_rating",
        f"{round_stable(effect_expr)} AS b_i",
    )


def start_new_user_effects(
    feed_df: DataFrame, model: AdditiveModel, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain an effect for each user not seen in training. The model itself is not updated."""
    known_users = model.effects[USER].select()
    movie_effects = model.effects[MOVIE].select("b_i")

    def apply_changes(changes_df: DataFrame, version: Version) -> None:
        deltas_df = lookup(
            lookup(changes_df, known_users, how="left_anti"), movie_effects
        ).selectExpr(
            "user_id",
            "sign AS n",
            f"sign * (rating - {double(model.mu)} - coalesce(b_i, 0)) AS total",
        )
        version.notes["lam"] = model.user_lam
        update_running_totals(store, version, "users", deltas_df)

    return follow_changes(feed_df, store, apply_changes, every=every)


def read_new_user_effects(store: Store) -> DataFrame:
    """Return the current ``n`` and ``b_u`` for each new ``user_id``."""
    users_df = store.read_latest(
        "users", "user_id BIGINT, n BIGINT, total DOUBLE"
    ).where("n > 0")
    lam = version.notes["lam"] if (version := store.latest()) else LAMBDA
    return users_df.selectExpr(
        "user_id", "n", f"{round_stable(shrink_mean('total / n', 'n', lam))} AS b_u"
    )
