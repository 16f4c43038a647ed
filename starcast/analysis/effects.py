"""Summary tables for charting a fitted model's effects and residuals."""

from pyspark.sql import DataFrame

from starcast.defaults import LAMBDA
from starcast.functions.calendar import hour_label, month_label
from starcast.functions.catalogue import genre_tags
from starcast.functions.numeric import round_stable
from starcast.functions.sql import double, named_columns
from starcast.models.additive import (
    GENRES,
    HOUR,
    MONTH,
    MOVIE,
    USER,
    AdditiveModel,
    Term,
)
from starcast.operators.histogram import centred_histogram
from starcast.operators.ranking import get_top_k

EXTREME_COUNT = 10
# Histogram bin widths for movie means, user effects and genre effects.
MOVIE_BIN_WIDTH = 0.25
USER_BIN_WIDTH = 0.25
GENRES_BIN_WIDTH = 0.1

_LABELS = {HOUR: hour_label, MONTH: month_label}


def compare_shrunk_effects(model: AdditiveModel, term: Term) -> DataFrame:
    """Return ``n``, ``avg_rating`` and the effects ``b_plain`` and ``b_shrunk`` for each movie or user."""
    return model.effects[term].frame.selectExpr(
        term.key,
        "n",
        f"{round_stable('avg_rating')} AS avg_rating",
        f"{round_stable('plain')} AS b_plain",
        f"{round_stable(term.effect)} AS b_shrunk",
    )


def build_effect_table(model: AdditiveModel, term: Term) -> DataFrame:
    """Return the rating count and effect for each key of a term."""
    return model.effects[term].frame.selectExpr(
        term.key, "n", f"{round_stable(term.effect)} AS {term.effect}"
    )


def movie_mean_histogram(model: AdditiveModel) -> DataFrame:
    """Return a histogram of mean ratings per movie."""
    return centred_histogram(model.effects[MOVIE].frame, "avg_rating", MOVIE_BIN_WIDTH)


def user_effect_histogram(model: AdditiveModel) -> DataFrame:
    """Return a histogram of unshrunk user effects."""
    return centred_histogram(model.effects[USER].frame, "plain", USER_BIN_WIDTH)


def genres_effect_histogram(model: AdditiveModel) -> DataFrame:
    """Return a histogram of genre combination effects."""
    return centred_histogram(
        model.effects[GENRES].frame, GENRES.effect, GENRES_BIN_WIDTH
    )


def find_extreme_effects(
    model: AdditiveModel, term: Term, k: int = EXTREME_COUNT
) -> DataFrame:
    """Return the top and bottom ``k`` keys by effect, labelled by ``side`` and ranked by ``place``."""
    effects = build_effect_table(model, term).selectExpr(term.key, term.effect, "n")
    highest = get_top_k(effects, k, by=term.effect, ties=term.key)
    lowest = get_top_k(effects, k, by=term.effect, ties=term.key, largest=False)
    return highest.selectExpr("'highest' AS side", "*").union(
        lowest.selectExpr("'lowest' AS side", "*")
    )


def profile_residuals(cells: DataFrame, term: Term, mean: str) -> DataFrame:
    """Return the residual count ``n`` and ``avg_resid`` per time value, with a ``label`` where available.

    ``cells`` is pre-aggregated: each row represents ``n`` residuals whose average is given by ``mean``.
    """
    profile = cells.groupBy(term.key).agg(
        *named_columns(n="sum(n)", avg_resid=round_stable(f"sum(n * {mean}) / sum(n)"))
    )
    label = [f"{_LABELS[term](term.key)} AS label"] if term in _LABELS else []
    return profile.selectExpr(term.key, *label, "n", "avg_resid")


def compute_genre_affinity(scored: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Return the rating count ``n`` and shrunk mean residual per ``user_id`` and ``tag``."""
    tagged = scored.where("user_id IS NOT NULL").selectExpr(
        "user_id", f"explode({genre_tags()}) AS tag", "resid"
    )
    affinity = round_stable(f"sum(resid) / (count(*) + {double(lam)})")
    return tagged.groupBy("user_id", "tag").agg(
        *named_columns(n="count(*)", affinity=affinity)
    )
