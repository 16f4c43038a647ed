"""Tests for the batch jobs from raw text to report: results, reruns and resuming after an interruption."""

from pathlib import Path

import pytest

from starcast.defaults import LAMBDA_GRIDS
from starcast.models.additive import MOVIE, USER, AdditiveModel, fit_additive_model
from starcast.operators.splits import repair_folds
from starcast.plans import full_run
from starcast.plans.prepare import prepare_data_sets
from starcast.plans.report import SECTIONS
from starcast.plans.train import train_and_validate
from starcast.queries import (
    fitting_sql,
    jobs,
    jobs_sql,
    streams_sql,
    tables,
    tables_sql,
    validation_sql,
)
from starcast.queries.folder import DataFolder
from starcast.queries.model_sql import LAM, SCORED_CTES
from starcast.sources.dumps import TextDump
from starcast.sources.store import Store
from tests.draws import assert_balanced_folds, assert_valid_holdout, compute_strata
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sorted_rows,
    sql,
    write_tables,
)


def write_text_dumps(
    data_dir: str, output_dir: Path, files: int = 1
) -> tuple[TextDump, TextDump]:
    """Write a data folder's raw lines to plain text files, each starting with a byte order mark."""
    (output_dir / "ratings").mkdir(parents=True)
    ratings, movies = (
        sql(data_dir, f"FROM {name}")["line"].to_pylist()
        for name in ("rating_lines", "movie_lines")
    )
    lines_by_file = {
        f"ratings/{index}.dat": ratings[index::files] for index in range(files)
    } | {"movies.dat": movies}
    for name, lines in lines_by_file.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8-sig"
        )
    return TextDump(str(output_dir / "ratings")), TextDump(
        str(output_dir / "movies.dat")
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_prepared_datasets_match_joined_rows_and_have_valid_holdout(
    spark, request, either_join_plan, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.prepare_data_sets(spark, data_dir).collect()
    expected = sql(
        data_dir, f"SELECT * EXCLUDE (file_name) FROM ({streams_sql.INGESTED_RATINGS})"
    )
    assert_same_rows([row[:6] for row in rows], expected)
    assert [row.stratum for row in rows] == compute_strata(rows)
    assert_valid_holdout(
        rows, [row.drawn for row in rows], [row.split == "validation" for row in rows]
    )


def test_prepared_tables_are_independent_of_input_file_layout(
    awkward_dir, tmp_path, store
):
    first_version = prepare_data_sets(
        *write_text_dumps(awkward_dir, tmp_path / "one"), store
    )
    prepare_data_sets(*write_text_dumps(awkward_dir, tmp_path / "many", files=5), store)
    assert store.current().name != first_version.name
    for table in ("working", "validation"):
        assert_same_rows(store.current().read(table), first_version.read(table))
    invalid_lines = sql(
        awkward_dir,
        f"SELECT line, status FROM ({tables_sql.PARSED_RATING_LINES}) WHERE status != 'ok'",
    )
    assert_same_rows(
        store.current().read("quarantine").drop("file_name"), invalid_lines
    )


def test_training_query_labels_every_rating_with_its_split(spark, small_dir):
    data = DataFolder(spark, small_dir)
    result_df = jobs.train_and_validate(spark, small_dir)
    holdout_df = result_df.where(
        "origin = 'holdout_ratings' AND split = 'validation' AND drawn IS NULL AND fold IS NULL"
    )
    assert_same_rows(
        holdout_df.select("rating_id", "rating"),
        data.holdout.select("rating_id", "rating"),
    )
    rows = (
        result_df.where("origin = 'ratings'")
        .join(data.ratings, ["rating_id", "rating"])
        .collect()
    )
    assert len(rows) == data.ratings.count() == result_df.count() - holdout_df.count()
    assert_valid_holdout(
        rows, [row.drawn for row in rows], [row.split == "test" for row in rows]
    )
    assert_balanced_folds([row for row in rows if row.split == "train"])
    assert all(
        row.pred is None if row.split == "train" else row.fold is None for row in rows
    )
    assert len({row.lam for row in rows}) == 1


def test_training_job_matches_separate_fits_on_same_split(
    spark, awkward_dir, tmp_path, store
):
    data = DataFolder(spark, awkward_dir)
    grid = (2.0, 12.0)
    run = train_and_validate(
        data.table("ratings"),
        data.table("holdout_ratings"),
        data.catalogue,
        store,
        grid,
        folds=3,
    )

    folds_df = repair_folds(run.training_rows)

    def compute_fold_rmse(fold: int, lam: float) -> float:
        is_held_out = f"(tested AND fold = {fold})"
        model = fit_additive_model(
            folds_df.where(f"NOT {is_held_out}"), terms=(MOVIE, USER), lam=lam
        )
        return (
            model.score(folds_df.where(is_held_out))
            .selectExpr("sqrt(avg(resid * resid))")
            .first()[0]
        )

    errors = {
        fold: {lam: compute_fold_rmse(fold, lam) for lam in grid} for fold in (1, 2, 3)
    }
    expected_errors = [
        (fold, *point) for fold, curve in errors.items() for point in curve.items()
    ]
    assert_same_rows(
        run.version.read("cv_errors").select("fold", "lam", "rmse"), expected_errors
    )
    assert run.lam == pytest.approx(
        sum(min(curve, key=curve.get) for curve in errors.values()) / 3
    )

    curves = [
        (
            lam,
            *(errors[fold][lam] for fold in errors),
            sum(c[lam] for c in errors.values()) / 3,
        )
        for lam in grid
    ]
    assert_same_rows(run.version.read("chart_cv_curves"), curves)
    assert (
        run.version.read("cv_rounds").count() == 3 * (5 + 5 + 2)
        and run.version.notes["lam_tuned"]
    )

    def write_data_dir(name: str, holdout_df) -> str:
        train_df = data.ratings.join(run.training_rows, "rating_id", "left_semi")
        table_dfs = {
            "ratings": train_df,
            "holdout_ratings": holdout_df,
            "movies": data.table("movies"),
        }
        return write_tables(
            tmp_path / name,
            **{table: sorted_rows(df) for table, df in table_dfs.items()},
        )

    def assert_table_matches_sql(table: str, data_dir: str, query: str) -> None:
        stored_df = (
            AdditiveModel.load(run.version).listing()
            if table == "model"
            else run.version.read(table)
        )
        actual_df = stored_df.where("step <= 7") if table == "comparison" else stored_df
        assert_matches_sql(
            actual_df, data_dir, query.replace(LAM, f"{run.lam}::DOUBLE")
        )

    validation_dir = write_data_dir("validation", data.holdout)
    assert_table_matches_sql("model", validation_dir, fitting_sql.MODEL_LISTING)
    assert_table_matches_sql(
        "scored_validation", validation_dir, jobs_sql.SCORED_HOLDOUT
    )
    assert_table_matches_sql(
        "chart_errors", validation_dir, validation_sql.ERROR_HISTOGRAM
    )
    assert_table_matches_sql(
        "chart_residual_by_hour", validation_dir, fitting_sql.RESIDUAL_BY_HOUR
    )
    assert_table_matches_sql(
        "chart_residual_by_month", validation_dir, fitting_sql.RESIDUAL_BY_MONTH
    )
    assert_table_matches_sql(
        "chart_residual_by_age", validation_dir, fitting_sql.AGE_EFFECTS
    )
    assert_table_matches_sql(
        "chart_movie_means", validation_dir, fitting_sql.MOVIE_MEAN_HISTOGRAM
    )
    assert_table_matches_sql(
        "chart_user_effects", validation_dir, fitting_sql.USER_EFFECT_HISTOGRAM
    )
    assert_table_matches_sql(
        "chart_genres_effects", validation_dir, fitting_sql.GENRES_EFFECT_HISTOGRAM
    )
    final_step_sql = "SELECT 8, 'validation', count(error), count(*) - count(error), sqrt(avg(error ^ 2)) FROM scored"
    expected_final_step = sql(
        validation_dir,
        f"{SCORED_CTES} {final_step_sql}".replace(LAM, f"{run.lam}::DOUBLE"),
    )
    assert_same_rows(
        run.version.read("comparison").where("step = 8"), expected_final_step
    )
    test_dir = write_data_dir(
        "test", data.ratings.join(run.training_rows, "rating_id", "left_anti")
    )
    assert_table_matches_sql("scored_test", test_dir, jobs_sql.SCORED_HOLDOUT)
    assert_table_matches_sql(
        "comparison", test_dir, validation_sql.MODEL_STAGE_COMPARISON
    )


def test_full_run_compares_eight_stages(spark, medium_dir):
    steps = jobs.full_run_from_text(spark, medium_dir).orderBy("step").collect()
    methods = [
        "mean",
        "movie",
        "user",
        "shrunk",
        "genres",
        "age",
        "clamped",
        "validation",
    ]
    assert [(row.step, row.method) for row in steps] == list(enumerate(methods, 1))
    assert len({row.n for row in steps[:4]}) == len({row.lam for row in steps}) == 1
    assert LAMBDA_GRIDS[-1][0] <= steps[0].lam <= LAMBDA_GRIDS[-1][-1]
    assert steps[6].rmse <= steps[5].rmse < steps[1].rmse < steps[0].rmse
    assert steps[7].rmse == pytest.approx(steps[6].rmse, rel=0.1)


def test_default_lambda_is_marked_as_untuned(spark, empty_dir, store):
    data = DataFolder(spark, empty_dir)
    train_and_validate(data.ratings, data.holdout, data.catalogue, store)
    assert Store(spark, store.path).current().notes == {"lam_tuned": False}


def test_full_run_on_empty_input_reports_null_rmse(spark, empty_dir):
    assert [
        (row.n, row.rmse) for row in jobs.full_run_from_text(spark, empty_dir).collect()
    ] == [(0, None)] * 8


def test_interrupted_run_resumes_with_same_results(
    spark, awkward_dir, tmp_path, monkeypatch
):
    dumps = write_text_dumps(awkward_dir, tmp_path / "input")
    output_dir = str(tmp_path / "output")
    original_commit = Store.commit
    uncommitted_versions = []

    def fail_before_training_commit(store, version):
        if store.path.endswith("training"):
            uncommitted_versions.append(version)
            raise InterruptedError
        return original_commit(store, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", fail_before_training_commit)
        full_run.run_from_text(spark, *dumps, output_dir)

    resumed = full_run.run_from_text(spark, *dumps, output_dir)
    assert [
        stage.name[-1]
        for stage in (resumed.data_sets, resumed.training, resumed.report)
    ] == ["1", "2", "1"]
    assert set(resumed.report.tables) == set(SECTIONS)
    for table in ("comparison", "scored_validation"):
        assert_same_rows(
            resumed.training.read(table), uncommitted_versions[0].read(table)
        )
    assert full_run.run_from_text(spark, *dumps, output_dir) == resumed

    (tmp_path / "input" / "ratings" / "late.dat").write_text("1::2::3::4\n")
    rerun = full_run.run_from_text(spark, *dumps, output_dir)
    assert [
        stage.name[-1] for stage in (rerun.data_sets, rerun.training, rerun.report)
    ] == ["2", "3", "2"]
