"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from starcast.models.additive import MOVIE, USER
from starcast.models.calibration import calibrate
from starcast.models.features import as_catalogue
from starcast.queries import streams_sql, tables_sql
from starcast.queries.folder import DataFolder
from starcast.sources.dumps import TextDump, parse_movie_lines
from starcast.sources.store import Store
from starcast.sources.tables import stream_table
from starcast.streaming import effects, ingest, scoring
from tests.awkward import make_edge_case_tables
from tests.support import add_parquet_file, assert_matches_sql, assert_same_rows, sql


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that streams three batches, failing and restarting before one commit and after another."""
    original_commit = Store.commit

    def make_failing_commit(after_commit: bool):
        def failing_commit(store, version):
            if after_commit:
                original_commit(store, version)
            raise InterruptedError("stopped on purpose")

        return failing_commit

    def run(start_query, write_batch, rows):
        write_batch(rows[0::3])
        start_query().awaitTermination()
        for batch_index, after_commit in ((1, False), (2, True)):
            write_batch(rows[batch_index::3])
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(Store, "commit", make_failing_commit(after_commit))
                start_query().awaitTermination()
            start_query().awaitTermination()

    return run


@pytest.fixture
def run_table(spark, tmp_path, run_with_stops):
    """Wrap `run_with_stops` for a job that reads one of the edge-case tables as a stream."""

    def run(table, start_query):
        input_dir = str(tmp_path / "inbox")
        run_with_stops(
            lambda: start_query(stream_table(spark, input_dir, table)),
            lambda rows: add_parquet_file(input_dir, table, rows),
            make_edge_case_tables()[table],
        )

    return run


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="module")
def model(data):
    return data.saved_model()


def test_each_line_is_ingested_exactly_once(
    spark, data, tmp_path, store, run_with_stops
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    catalogue = as_catalogue(parse_movie_lines(data.table("movie_lines")))

    def write_batch(rows):
        text = "".join(f"{line}\n" for _, line in rows)
        (input_dir / f"{len(list(input_dir.iterdir()))}.dat").write_text(
            text, encoding="utf-8-sig"
        )

    def start_query():
        return ingest.start_ingest(
            TextDump(str(input_dir)).stream(spark), catalogue, store
        )

    run_with_stops(start_query, write_batch, make_edge_case_tables()["rating_lines"])
    ratings_df = ingest.read_ingested_ratings(store)
    assert {row.file_name for row in ratings_df.collect()} == {
        "0.dat",
        "1.dat",
        "2.dat",
    }
    assert_same_rows(
        ratings_df.drop("file_name"),
        sql(data.path, streams_sql.INGESTED_RATINGS).drop_columns("file_name"),
    )
    invalid_lines = sql(
        data.path,
        f"SELECT line, status FROM ({tables_sql.PARSED_RATING_LINES}) WHERE status != 'ok'",
    )
    assert_same_rows(
        ingest.read_quarantined_lines(store).drop("file_name"), invalid_lines
    )


def test_each_request_is_scored_exactly_once(data, model, store, run_table):
    run_table(
        "score_requests",
        lambda requests_df: scoring.start_scoring(
            requests_df, model, data.catalogue, store
        ),
    )
    assert_matches_sql(
        scoring.read_predictions(store), data.path, streams_sql.REQUEST_PREDICTIONS
    )


def test_daily_errors_count_each_message_once(data, model, store, run_table):
    run_table(
        "rating_feed",
        lambda feed_df: scoring.start_error_monitoring(
            feed_df, model, data.catalogue, store
        ),
    )
    assert_matches_sql(
        scoring.read_daily_errors(store), data.path, streams_sql.DAILY_ERRORS
    )


def test_movie_effects_retract_superseded_ratings(data, store, run_table):
    run_table(
        "rating_feed",
        lambda feed_df: effects.start_movie_effects(
            feed_df, data.table("ratings"), store
        ),
    )
    assert_matches_sql(
        effects.read_movie_effects(store), data.path, streams_sql.CURRENT_MOVIE_EFFECTS
    )


def test_new_user_effects_retract_superseded_ratings(data, store, run_table):
    model = data.fit([MOVIE, USER])
    run_table(
        "rating_feed",
        lambda feed_df: effects.start_new_user_effects(feed_df, model, store),
    )
    assert_matches_sql(
        effects.read_new_user_effects(store), data.path, streams_sql.NEW_USER_EFFECTS
    )


def test_running_query_updates_table_after_each_batch(spark, tmp_path, store):
    input_dir = str(tmp_path / "inbox")
    sent_at = make_edge_case_tables()["rating_feed"][0][-1]
    ratings_df = spark.sql(
        "VALUES (1L, 5L, 10L, 4D) AS t(rating_id, user_id, movie_id, rating)"
    )
    add_parquet_file(input_dir, "rating_feed", [(1, 2, 6, 10, 2.0, 0, sent_at)])
    feed_df = stream_table(spark, input_dir, "rating_feed", bytes_per_batch=1)
    query = effects.start_movie_effects(
        feed_df, ratings_df, store, lam=1, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(effects.read_movie_effects(store), [(10, 2, 3.0, 0.0)])
        add_parquet_file(input_dir, "rating_feed", [(2, 1, 5, 20, 5.0, 0, sent_at)])
        query.processAllAvailable()
        assert_same_rows(
            effects.read_movie_effects(store), [(10, 1, 2.0, -0.75), (20, 1, 5.0, 0.75)]
        )
    finally:
        query.stop()


def test_state_store_keeps_one_typed_row_per_rating_across_updates(
    spark, tmp_path, store
):
    input_dir = str(tmp_path / "inbox")
    sent_at = make_edge_case_tables()["rating_feed"][0][-1]
    ratings_df = spark.sql(
        "VALUES (7L, 1L, 10L, 1D), (8L, 1L, 10L, 5D) AS t(rating_id, user_id, movie_id, rating)"
    )
    # Each batch pairs its (message_id, movie_id, rating) messages with the table expected after processing them.
    batches = [
        ([(msg_id, 10, 3.0) for msg_id in range(500)], [(10, 2, 4.0)]),
        ([(600, 20, 2.0)], [(10, 1, 5.0), (20, 1, 2.0)]),
        ([(600, 20, 2.0), (550, 30, 1.0)], [(10, 1, 5.0), (20, 1, 2.0)]),
        ([(700, 20, None)], [(10, 1, 5.0)]),
        ([(800, None, 4.5)], [(10, 1, 5.0), (None, 1, 4.5)]),
    ]
    for messages, expected in batches:
        add_parquet_file(
            input_dir,
            "rating_feed",
            [(msg_id, 7, 1, *values, 0, sent_at) for msg_id, *values in messages],
        )
        effects.start_movie_effects(
            stream_table(spark, input_dir, "rating_feed"), ratings_df, store
        ).awaitTermination()
        assert_same_rows(effects.read_movie_effects(store).drop("b_i"), expected)
    (row,) = spark.read.format("statestore").load(f"{store.path}/_progress").collect()
    assert (row.key.rating_id, row.value[0].message_id, row.value[0].rating) == (
        7,
        800,
        4.5,
    )


def test_daily_coverage_counts_each_message_once(data, store, run_table):
    calibrated, _ = calibrate(data.ratings, data.catalogue)
    run_table(
        "rating_feed",
        lambda feed_df: scoring.start_interval_monitoring(
            feed_df, calibrated, data.catalogue, store
        ),
    )
    assert_matches_sql(
        scoring.read_daily_coverage(store), data.path, streams_sql.DAILY_COVERAGE
    )
