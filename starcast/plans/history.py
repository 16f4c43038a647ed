"""Compare training window lengths. If recent years perform as well as the full history, refits can skip older data."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from starcast.defaults import LAMBDA
from starcast.functions.numeric import root_mean_square
from starcast.models.additive import MOVIE, USER, fit_additive_model
from starcast.plans.archive import VALIDATION, WORKING, RatingArchive
from starcast.session import run_concurrently

# None selects the entire working set, including ratings without a timestamp.
HISTORY_YEARS = (1, 2, 5, 10, None)


def compare_history_lengths(
    archive: RatingArchive,
    window_lengths: Sequence[int | None] = HISTORY_YEARS,
    lam: float = LAMBDA,
) -> DataFrame:
    """Fit the movie and user model on the last ``history_years`` of the working set, for each of ``window_lengths``.

    Each fit reads only its own year partitions and is evaluated on the validation ratings of the latest year,
    ``test_year``. Of those ``n_test`` rows, ``n_cold`` have an unseen user or movie, whose effect is treated as
    zero in ``rmse``. The result is empty if the working set has no timestamped ratings.
    """
    (latest_year,) = (
        archive.contents().where(f"split = '{WORKING}'").selectExpr("max(year)").first()
    )
    test_year = latest_year or 0
    test_df = archive.read(VALIDATION, years=(test_year, test_year))

    def evaluate_window(num_years: int | None) -> DataFrame:
        train_df = archive.read(
            WORKING, years=num_years and (test_year - num_years + 1, test_year)
        )
        model = fit_additive_model(train_df, terms=(MOVIE, USER), lam=lam)
        return model.score(test_df).selectExpr(
            f"int({num_years or 'NULL'}) AS history_years",
            f"{test_year} AS test_year",
            f"{model.n}L AS n_train",
            "count(*) AS n_test",
            "count_if(n_unseen > 0) AS n_cold",
            f"{root_mean_square('pred_fallback - rating')} AS rmse",
        )

    results = run_concurrently(
        test_df.sparkSession,
        *(partial(evaluate_window, num_years) for num_years in window_lengths),
    )
    return reduce(DataFrame.union, results).where(str(latest_year is not None))
