"""Out-of-fold predictions: score each rating with the full additive model fitted on the other folds.

All folds are fitted together. Every table has one column per fold that excludes that fold's rows, so fitting takes
the same three scans as a single model, and a fourth scan computes the predictions. If the movie effects are too
large to broadcast, the ratings are partitioned into user blocks once and that partitioning is reused for all scans.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from starcast.defaults import FOLDS, LAMBDA, RATING_SCALE
from starcast.functions.numeric import is_on_scale, round_stable
from starcast.functions.sql import double, named_columns
from starcast.models.features import MOVIE_AGE_SQL, with_features, with_time_features
from starcast.operators.blocks import Blocks, should_use_blocks
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.placement import get_bucketing_columns, sum_by_key
from starcast.operators.skew import NO_SKEW, Skew
from starcast.sources.scratch import checkpoint, materialise


def predict_out_of_fold(
    ratings: DataFrame,
    catalogue: Dimension | None = None,
    folds: int = FOLDS,
    lam: float = LAMBDA,
    user_lam: float | None = None,
    scale: tuple[float, float] = RATING_SCALE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ratings within ``scale`` with their unclamped out-of-fold prediction, ``raw_pred``.

    ``ratings`` must have a ``fold`` column from 1 to ``folds``. Effects not seen in the other folds default to zero,
    and ``user_n`` is the user's rating count in those folds. The result is materialised and includes the columns
    in ``keep``, or all input columns by default.
    """
    rows, fold_ids = ratings.where(is_on_scale(scale=scale)), range(1, folds + 1)

    def build_out_of_fold_terms(value_template: str) -> dict[str, str]:
        """Build per-fold SQL terms that count the other folds' rows and sum ``value_template`` over them."""
        counts = {f"n_{f}": f"IF(fold = {f}, 0L, 1L)" for f in fold_ids}
        return {
            "n": "1L",
            **counts,
            **{
                f"sum_{f}": f"IF(fold = {f}, 0D, {value_template.format(f=f)})"
                for f in fold_ids
            },
        }

    def case_by_fold(values: dict[int, str]) -> str:
        return f"CASE fold {' '.join(f'WHEN {f} THEN {value}' for f, value in values.items())} END"

    def compute_effects(
        name: str, sums: Dimension, shrinkage: float, **extra_columns: str
    ) -> Dimension:
        build_skew = (
            Skew.of_stored_rows
            if sums.keys in (("user_id",), ("movie_id",))
            else Skew.from_counts
        )
        skew[sums.keys] = build_skew(
            sums.frame, sums.keys, sums.totals["total"], sums.totals["most"]
        )
        effect_exprs = {
            f: f"try_divide(sum_{f} - n_{f} * {mu[f]}, n_{f} + {double(shrinkage)})"
            for f in fold_ids
        }
        return sums.select(
            **{f"{name}_{f}": f"coalesce({effect_exprs[f]}, 0)" for f in fold_ids},
            **extra_columns,
        )

    mean_exprs = {f"mu_{f}": f"try_divide(sum(sum_{f}), sum(n_{f}))" for f in fold_ids}
    movie_sums = _stage_sums_by_key(
        rows, "movie_id", build_out_of_fold_terms("rating"), **mean_exprs
    )
    skew = {}
    mu = {f: double(movie_sums.totals[f"mu_{f}"]) for f in fold_ids}
    b_i = compute_effects("b_i", movie_sums, lam)

    output_columns = list(ratings.columns if keep is None else keep)
    row_count = movie_sums.totals["total"]
    use_blocks = (
        not b_i.fits_broadcast
        and should_use_blocks(row_count)
        and not get_bucketing_columns(rows)
    )
    required_columns = {
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "fold",
        *output_columns,
        *get_bucketing_columns(rows),
    }
    required_columns |= set() if "ts" in rows.columns else {"rating_year"}
    rows = rows.drop("title", "genres") if catalogue else rows
    rows = rows.select(
        *(
            name
            for name in rows.columns
            if name in required_columns | {"title", "genres"}
        )
    )
    with (
        Blocks(rows, "user_id", row_count).cached() if use_blocks else nullcontext()
    ) as blocks:
        user_terms = build_out_of_fold_terms("rating - b_i_{f}")
        if blocks:
            movie_columns = ["genres", "release_year", *({"title"} & required_columns)]
            with_movies = blocks.attach(
                blocks.rows,
                b_i,
                *([catalogue.select(*movie_columns)] if catalogue else []),
            )
            user_sums = _stage_sums(blocks.sums(with_movies, **user_terms), "user_id")
        else:
            bucketing_columns = (
                get_bucketing_columns(rows) if b_i.fits_broadcast else []
            )
            projected = lookup(
                rows.select(
                    "user_id", "movie_id", "rating", "fold", *bucketing_columns
                ),
                b_i,
                skew=skew,
            )
            user_sums = _stage_sums_by_key(projected, "user_id", user_terms)
        b_u = compute_effects(
            "b_u",
            user_sums,
            lam if user_lam is None else user_lam,
            **{f"user_n_{f}": f"n_{f}" for f in fold_ids},
        )

        if not blocks:
            features = with_features(rows, catalogue, b_u, b_i, skew=skew)
        elif catalogue:
            with_time = with_time_features(blocks.attach(with_movies, b_u))
            features = with_time.withColumn(
                "years_old", *named_columns(years_old=MOVIE_AGE_SQL)
            )
        else:
            features = with_features(blocks.attach(with_movies, b_u), None)
        genre_age_sums = checkpoint(
            sum_by_key(
                features,
                "genres",
                "years_old",
                **build_out_of_fold_terms("rating - b_i_{f} - b_u_{f}"),
            )
        )
        passthrough_terms = {name: name for name in genre_age_sums.columns[2:]}
        b_g = compute_effects(
            "b_g", _stage_sums_by_key(genre_age_sums, "genres", passthrough_terms), 0
        )
        age_terms = {
            **passthrough_terms,
            **{f"sum_{f}": f"sum_{f} - n_{f} * b_g_{f}" for f in fold_ids},
        }
        b_t = compute_effects(
            "b_t",
            _stage_sums_by_key(
                lookup(genre_age_sums, b_g, skew=NO_SKEW), "years_old", age_terms
            ),
            0,
        )

        # Select each rating's own fold values first, to keep rows narrow if the genre join needs a shuffle.
        fold_columns = named_columns(
            _so_far=case_by_fold({f: f"{mu[f]} + b_i_{f} + b_u_{f}" for f in fold_ids}),
            _user_n=case_by_fold({f: f"user_n_{f}" for f in fold_ids}),
        )
        raw_pred = case_by_fold({f: f"_so_far + b_g_{f} + b_t_{f}" for f in fold_ids})
        partial_preds = features.select("*", *fold_columns)
        joined = (
            blocks.attach(blocks.attach(partial_preds, b_g), b_t)
            if blocks
            else lookup(partial_preds, b_g, b_t, skew=skew)
        )
        return materialise(
            joined.select(
                *output_columns,
                *named_columns(raw_pred=round_stable(raw_pred), user_n="_user_n"),
            )
        )


def _stage_sums_by_key(
    rows: DataFrame, key: str, terms: dict[str, str], **totals: str
) -> Dimension:
    return _stage_sums(sum_by_key(rows, key, **terms), key, **totals)


def _stage_sums(sums: DataFrame, key: str, **totals: str) -> Dimension:
    skew_aggregates = {"total": "coalesce(sum(n), 0)", "most": "coalesce(max(n), 0)"}
    return Dimension.stage(sums, key, **skew_aggregates, **totals)
