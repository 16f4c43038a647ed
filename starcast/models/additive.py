"""The additive model: a rating is the global mean plus movie, user, genre and time effects.

Each effect is fitted once, on the residuals of the previous ones. Movie and user effects are
shrunk towards zero; genre and time effects are unregularised means. The whole fit takes three scans
of the ratings, each with map-side aggregation before the shuffle. Ratings that are bucketed by user, as
in an archive, are never shuffled for the user join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from starcast.defaults import LAMBDA, RATING_SCALE
from starcast.functions.numeric import clamp, is_on_scale, round_stable, shrink_mean
from starcast.functions.sql import array, double, named_columns, struct
from starcast.models.features import (
    MOVIE_AGE_SQL,
    with_features,
    with_movie_details,
    with_time_features,
)
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.placement import get_bucketing_columns, sum_by_key
from starcast.operators.skew import NO_SKEW, Skew
from starcast.session import run_concurrently
from starcast.sources.scratch import checkpoint
from starcast.sources.sizes import Size
from starcast.sources.store import Store, Version


@dataclass(frozen=True)
class Term:
    """A model term: its name, join key column and effect column."""

    name: str
    key: str
    effect: str


MOVIE = Term("movie", "movie_id", "b_i")
USER = Term("user", "user_id", "b_u")
GENRES = Term("genres", "genres", "b_g")
AGE = Term("age", "years_old", "b_t")
HOUR = Term("hour", "rating_hour", "b_t")
MONTH = Term("month", "rating_month", "b_t")
YEAR = Term("year", "rating_year", "b_t")

BASE_TERMS = (MOVIE, USER, GENRES)
TIME_TERMS = (AGE, HOUR, MONTH, YEAR)
FULL_MODEL = (*BASE_TERMS, AGE)
TERMS_BY_NAME = {term.name: term for term in (*BASE_TERMS, *TIME_TERMS)}


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the mean ``mu`` of its ``n`` training ratings, and one effect table per term.

    Every table has the term's key, its row count ``n`` and its effect. The movie and user tables
    also have ``avg_rating`` and ``plain``, the unregularised effect. Movie effects are shrunk
    by ``lam``, and user effects by ``user_lam``.
    """

    mu: float | None
    n: int
    lam: float
    user_lam: float
    scale: tuple[float, float]
    effects: Mapping[Term, Dimension]

    def with_effects(
        self,
        rows: DataFrame,
        catalogue: Dimension | None = None,
        details: Sequence[str] = (),
        beside: Sequence[Dimension] = (),
        as_trained: bool = False,
    ) -> DataFrame:
        """Add each term's key and effect columns. Unseen keys get a null effect.

        ``details`` lists extra columns of the movie and user tables to add as ``movie_<name>``
        and ``user_<name>``. ``beside`` lists extra tables, keyed by user or movie, to join in the
        same shuffles. Set ``as_trained`` if the rows have the same user and movie distribution as the
        training data; skew is then estimated from the model's counts instead of being measured.
        """
        id_tables = [
            self.effects[term].select(
                term.effect, **{f"{term.name}_{c}": c for c in details}
            )
            for term in (USER, MOVIE)
            if term in self.effects
        ]
        # Join user tables first, so that titles and genres are added after the last shuffle.
        id_tables = sorted(
            [*id_tables, *beside], key=lambda table: table.keys != (USER.key,)
        )
        feature_tables = {
            term: table
            for term, table in self.effects.items()
            if term not in (USER, MOVIE)
        }
        skew = (
            {
                table.keys: _estimate_skew(table, self.n)
                for table in self.effects.values()
            }
            if as_trained
            else None
        )
        joined = (
            with_features(rows, catalogue, *id_tables, skew=skew)
            if feature_tables
            else lookup(rows, *id_tables, skew=skew)
        )
        for term, table in feature_tables.items():
            joined = _lookup_with_training_skew(joined, table, self.n, term.effect)
        return joined

    def predict(
        self, rows: DataFrame, catalogue: Dimension | None = None, **lookup_kwargs
    ) -> DataFrame:
        """Add effect and prediction columns to rows with ``user_id``, ``movie_id`` and ``ts``.

        ``raw_pred`` and its clamped form ``pred`` are null if any key is unseen. ``base_pred`` and
        its clamped form ``pred_fallback`` treat the ``n_unseen`` missing effects as zero. ``lookup_kwargs``
        are forwarded to ``with_effects``.
        """
        effect_cols = [term.effect for term in self.effects]
        unclamped = self.with_effects(rows, catalogue, **lookup_kwargs).selectExpr(
            "*",
            " + ".join([double(self.mu), *effect_cols]) + " AS raw_pred",
            " + ".join([double(self.mu), *(f"coalesce({e}, 0)" for e in effect_cols)])
            + " AS base_pred",
            " + ".join(f"int({e} IS NULL)" for e in effect_cols) + " AS n_unseen",
        )
        return unclamped.selectExpr(
            "*",
            f"{clamp('raw_pred', self.scale)} AS pred",
            f"{clamp('base_pred', self.scale)} AS pred_fallback",
        )

    def score(
        self, ratings: DataFrame, catalogue: Dimension | None = None, **lookup_kwargs
    ) -> DataFrame:
        """Predict the ratings within the rating scale, and add the absolute ``error`` and unclamped ``resid``."""
        predictions = self.predict(
            ratings.where(is_on_scale(scale=self.scale)), catalogue, **lookup_kwargs
        )
        return predictions.selectExpr(
            "*", "abs(pred - rating) AS error", "rating - raw_pred AS resid"
        )

    def listing(self) -> DataFrame:
        """Return the global mean and all effects as rows of ``term``, ``effect_key``, ``n`` and ``effect``."""
        mean_df = self._parameters().selectExpr(
            "'mu' AS term",
            "string(NULL) AS effect_key",
            "n",
            f"{round_stable('mu')} AS effect",
        )
        term_dfs = (
            table.frame.selectExpr(
                f"'{term.name}'", f"string({term.key})", "n", round_stable(term.effect)
            )
            for term, table in self.effects.items()
        )
        return reduce(DataFrame.union, term_dfs, mean_df)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``load`` requires, keyed by name."""
        effects = {
            f"{term.name}_effects": table.frame for term, table in self.effects.items()
        }
        return {**effects, "parameters": self._parameters()}

    def save(self, store: Store, tag: str = "") -> Version:
        """Publish the model as the store's next version."""
        return store.publish(self.tables(), tag)

    @classmethod
    def load(cls, version: Version) -> "AdditiveModel":
        """Load a saved model. Scoring does not require the training data."""
        params = version.read("parameters").collect()[0]
        terms = [TERMS_BY_NAME[name] for name in params.terms]
        effects = {
            term: Dimension.stored(version, f"{term.name}_effects", term.key)
            for term in terms
        }
        user_lam = params.asDict().get("user_lam", params.lam)
        return cls(
            params.mu,
            params.n,
            params.lam,
            user_lam,
            (params.min_rating, params.max_rating),
            effects,
        )

    def _parameters(self) -> DataFrame:
        return self.effects[MOVIE].frame.sparkSession.sql(
            f"""SELECT {double(self.mu)} AS mu, {self.n}L AS n,
                       {double(self.lam)} AS lam, {double(self.user_lam)} AS user_lam,
                       {double(self.scale[0])} AS min_rating, {double(self.scale[1])} AS max_rating,
                       {array(repr(term.name) for term in self.effects)} AS terms"""
        )


def fit_additive_model(
    ratings: DataFrame,
    catalogue: Dimension | None = None,
    terms: Sequence[Term] = FULL_MODEL,
    lam: float = LAMBDA,
    scale: tuple[float, float] = RATING_SCALE,
    user_lam: float | None = None,
) -> AdditiveModel:
    """Fit the model on the ratings within the rating scale.

    ``terms`` must be movie, user, genres and one time term, or a prefix of that sequence. Titles and
    genres come from ``catalogue`` if given, and otherwise from the ratings' own columns. ``user_lam``
    is the shrinkage for user effects and defaults to ``lam``, the shrinkage for movie effects.
    """
    user_lam = lam if user_lam is None else user_lam
    _validate_params(tuple(terms), lam, user_lam)
    ratings = ratings.where(is_on_scale(scale=scale))
    model = _fit_movie_effects(ratings, lam, user_lam, scale)
    if USER in terms:
        model = replace(
            model, effects={**model.effects, USER: _fit_user_effects(ratings, model)}
        )
    if GENRES in terms:
        time_term = terms[3] if len(terms) > 3 else None
        residuals = _unexplained(ratings, catalogue, model, terms[3:])
        new_effects = (
            _fit_genre_and_time_effects(residuals, time_term)
            if time_term
            else {GENRES: _fit_genre_effects(residuals)}
        )
        model = replace(model, effects={**model.effects, **new_effects})
    return model


def fit_with_time_profiles(
    ratings: DataFrame,
    catalogue: Dimension | None,
    alt_terms: Sequence[Term],
    lam: float = LAMBDA,
) -> tuple[AdditiveModel, dict[Term, Dimension]]:
    """Fit the full model and, in the same scans, each time term in ``alt_terms`` as an alternative to age."""
    ratings = ratings.where(is_on_scale())
    time_terms = (AGE, *alt_terms)
    model = fit_additive_model(ratings, terms=(MOVIE, USER), lam=lam)
    levels = array(struct(term=f"'{term.name}'", level=term.key) for term in time_terms)
    residuals = _unexplained(ratings, catalogue, model, time_terms).selectExpr(
        "genres", "n", "total", f"inline({levels})"
    )
    sums = checkpoint(
        residuals.groupBy("genres", "term", "level").agg(
            *named_columns(n="sum(n)", total="sum(total)")
        )
    )

    def fit_term(term: Term) -> dict[Term, Dimension]:
        return _fit_genre_and_time_effects(
            sums.where(f"term = '{term.name}'").withColumnRenamed("level", term.key),
            term,
        )

    age_effects, *alt_effects = run_concurrently(
        ratings.sparkSession, *(partial(fit_term, term) for term in time_terms)
    )
    profiles = {term: effects[term] for term, effects in zip(alt_terms, alt_effects)}
    return replace(model, effects={**model.effects, **age_effects}), profiles


def _validate_params(terms: tuple[Term, ...], *lams: float) -> None:
    allowed = [
        BASE_TERMS[:1],
        BASE_TERMS[:2],
        BASE_TERMS,
        *((*BASE_TERMS, t) for t in TIME_TERMS),
    ]
    if terms not in allowed:
        raise ValueError(
            "Terms are fitted in the order movie, user, genres and one time term"
        )
    for lam in lams:
        if not lam >= 0:
            raise ValueError(f"The shrinkage must be at least 0, not {lam}")


def _lookup_with_training_skew(
    rows: DataFrame, table: Dimension, total: int, *columns: str
) -> DataFrame:
    """Join effect columns onto rows, assuming their keys are distributed like the table's training counts."""
    lookup_table = table.select(*columns)
    if lookup_table.fits_broadcast:
        return lookup(rows, lookup_table)
    return lookup(rows, lookup_table, skew=_estimate_skew(table, total))


def _estimate_skew(table: Dimension, total: int) -> Skew:
    """Estimate join skew. User and movie joins see rows in their stored layout; all others see already joined rows."""
    estimator = (
        Skew.of_stored_rows
        if table.keys in ((USER.key,), (MOVIE.key,))
        else Skew.from_counts
    )
    return estimator(table.frame, table.keys, total)


def _fit_movie_effects(
    ratings: DataFrame, lam: float, user_lam: float, scale: tuple[float, float]
) -> AdditiveModel:
    sums = ratings.groupBy("movie_id").agg(
        *named_columns(n="count(*)", total="sum(rating)")
    )
    movies = Dimension.stage(
        sums, "movie_id", n="coalesce(sum(n), 0)", mu="sum(total) / sum(n)"
    )
    mu = movies.totals["mu"]
    mean_residual = f"total / n - {double(mu)}"
    table = movies.select(
        "n",
        avg_rating="total / n",
        plain=mean_residual,
        b_i=shrink_mean(mean_residual, "n", lam),
    )
    return AdditiveModel(mu, movies.totals["n"], lam, user_lam, scale, {MOVIE: table})


def _fit_user_effects(ratings: DataFrame, model: AdditiveModel) -> Dimension:
    movies = model.effects[MOVIE]
    bucket_cols = get_bucketing_columns(ratings) if movies.fits_broadcast else []
    projected = ratings.selectExpr("user_id", "movie_id", "rating", *bucket_cols)
    joined = _lookup_with_training_skew(projected, movies, model.n, "b_i", "avg_rating")
    sums = sum_by_key(
        joined,
        "user_id",
        n="1L",
        total="rating",
        above_plain="rating - avg_rating",
        left="rating - b_i",
    )
    b_u = shrink_mean(f"left / n - {double(model.mu)}", "n", model.user_lam)
    users = sums.selectExpr(
        "user_id",
        "n",
        "total / n AS avg_rating",
        "above_plain / n AS plain",
        f"{b_u} AS b_u",
    )
    return Dimension.stage(users, "user_id")


def _unexplained(
    ratings: DataFrame,
    catalogue: Dimension | None,
    model: AdditiveModel,
    times: Sequence[Term],
) -> DataFrame:
    """Return the residuals after movie and user effects. Each row holds the residual ``total`` of ``n`` ratings."""
    calendar_cols = list(
        dict.fromkeys(YEAR.key if term == AGE else term.key for term in times)
    )
    group_cols = ["movie_id", *calendar_cols]
    movie_tables = [model.effects[MOVIE].select("b_i")]
    if catalogue:
        movie_tables.append(catalogue.select("genres", "release_year"))
    else:
        ratings = with_movie_details(ratings, None)
        group_cols = [*group_cols, "genres", "release_year"]
    enriched = with_time_features(ratings) if times else ratings
    projected = enriched.selectExpr(
        *group_cols, "user_id", "rating", *get_bucketing_columns(ratings)
    )
    row_exprs = ("*", "1L AS n", "rating - b_u AS total")
    can_broadcast = all(table.fits_broadcast for table in movie_tables)

    if can_broadcast or len(calendar_cols) <= 1:
        with_users = _lookup_with_training_skew(
            projected, model.effects[USER], model.n, "b_u"
        )
        # Pre-aggregate by movie to avoid shuffling the ratings a second time for the movie join.
        agg_exprs = named_columns(n="count(*)", total="sum(rating - b_u)")
        sums = (
            with_users.selectExpr(*row_exprs)
            if can_broadcast
            else with_users.groupBy(*group_cols).agg(*agg_exprs)
        )
        joined = lookup(sums, *movie_tables, skew=NO_SKEW)
    else:
        # Grouping by several calendar columns barely reduces the row count, and the result would be shuffled twice.
        skew = {
            (term.key,): _estimate_skew(model.effects[term], model.n)
            for term in (USER, MOVIE)
        }
        joined = lookup(
            projected, model.effects[USER].select("b_u"), *movie_tables, skew=skew
        ).selectExpr(*row_exprs)
    time_keys = [
        f"{MOVIE_AGE_SQL} AS {AGE.key}" if term == AGE else term.key for term in times
    ]
    return joined.selectExpr(
        "genres", *time_keys, "n", f"total - n * ({double(model.mu)} + b_i) AS total"
    )


def _fit_genre_effects(left: DataFrame) -> Dimension:
    means = left.groupBy("genres").agg(
        *named_columns(n="sum(n)", b_g="sum(total) / sum(n)")
    )
    return Dimension.stage(means, "genres")


def _fit_genre_and_time_effects(
    left: DataFrame, time_term: Term
) -> dict[Term, Dimension]:
    """Fit both terms from a single aggregate of the residuals in ``left``, grouped by genres and time value."""
    genres_window = "PARTITION BY genres"
    sums = left.groupBy("genres", time_term.key).agg(
        *named_columns(n="sum(n)", total="sum(total)")
    )
    aggregates = Dimension.stage(
        sums.selectExpr(
            "*",
            f"sum(n) OVER ({genres_window}) AS genres_n",
            f"sum(total) OVER ({genres_window}) / sum(n) OVER ({genres_window}) AS b_g",
            f"{time_term.key} <=> min({time_term.key}) OVER ({genres_window}) AS is_first",
        ),
        "genres",
        strings="count_if(is_first)",
        text_bytes="coalesce(sum(IF(is_first, octet_length(genres), 0)), 0)",
        time_span=f"coalesce(max({time_term.key}) - min({time_term.key}) + 1, 0)",
    )
    genres = replace(
        aggregates.where("is_first").select(n="genres_n", b_g="b_g"),
        size=Size(
            aggregates.totals["strings"], {"genres": aggregates.totals["text_bytes"]}
        ),
    )
    means = aggregates.frame.groupBy(time_term.key).agg(
        *named_columns(n="sum(n)", b_t="sum(total - n * b_g) / sum(n)")
    )
    return {
        GENRES: genres,
        time_term: Dimension(
            means, (time_term.key,), Size(aggregates.totals["time_span"] + 1)
        ),
    }
