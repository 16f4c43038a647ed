"""Archived ratings match unarchived results while scanning fewer files and avoiding a shuffle by user."""

import shutil

import pytest
from starcast.models import additive
from starcast.models.additive import USER, fit_additive_model
from starcast.models.features import as_catalogue
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.placement import sum_by_key
from starcast.operators.splits import draw_folds, split_three_ways, with_split
from starcast.plans.archive import RatingArchive, archive_ratings
from starcast.queries.folder import DataFolder
from starcast.sources.layout import Layout
from starcast.sources.scratch import checkpoint
from starcast.sources.store import Store
from tests.awkward import YEAR_2000_TS, SECONDS_PER_YEAR
from tests.support import (
    get_operators_above_scan,
    assert_same_rows,
    largest_partition_share,
    get_scan_metrics,
    spark_settings,
)

BUCKETS, HOT_USER, SLOT = 16, 7, "user_id_slot"
COLUMNS = ("rating_id", "user_id", "movie_id", "rating", "ts")


@pytest.fixture(scope="module")
def ratings(spark):
    """Ratings from the middle of 2000, 2001 and 2002. A third belong to HOT_USER and a sixth have a null user_id."""
    return spark.range(120_000).selectExpr(
        "id AS rating_id",
        f"CASE WHEN id % 3 = 0 THEN {HOT_USER} WHEN id % 6 > 1 THEN id % 2003 - 50 END AS user_id",
        "id % 53 AS movie_id",
        "(id % 7 + id % 53 % 4 + 1) / 2 AS rating",
        f"IF(id % 1000 = 0, NULL, {YEAR_2000_TS + SECONDS_PER_YEAR // 2} + id DIV 40000 * {SECONDS_PER_YEAR}) AS ts",
    )


@pytest.fixture(scope="module")
def archive(spark, ratings, tmp_path_factory) -> RatingArchive:
    splits = {
        "train": ratings.where("rating_id % 11 > 0"),
        "test": ratings.where("rating_id % 11 = 0"),
    }
    return archive_ratings(
        splits, Store(spark, str(tmp_path_factory.mktemp("archive"))), BUCKETS
    )


@pytest.fixture
def users(spark, without_broadcasts) -> Dimension:
    users_df = spark.range(-1, 1500).selectExpr(
        "nullif(id, -1) AS user_id", "id * 10 AS tenfold"
    )
    return Dimension.stage(users_df, "user_id")


def get_operators_before(df, operator_name: str, skipped: int = 0) -> list[str]:
    """Return the operator names from the archive scan up to `operator_name`, ignoring its first `skipped` matches."""
    names = [node.nodeName() for node in get_operators_above_scan(df, SLOT)]
    return names[
        : [index for index, name in enumerate(names) if name == operator_name][skipped]
    ]


def test_relocated_archive_preserves_rows_and_bucketing(
    spark, archive, ratings, users, tmp_path
):
    relocated_dir = tmp_path / "it's 100% moved"
    shutil.copytree(archive.version.path, relocated_dir / archive.version.name)
    archived_df = RatingArchive(Store(spark, str(relocated_dir)).current()).read()
    assert_same_rows(archived_df.select(*COLUMNS), ratings)
    assert "Exchange" not in get_operators_before(
        lookup(archived_df, users), "ShuffledHashJoin"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_user_join_does_not_shuffle_ratings(archive, ratings, users, how):
    joined_df = lookup(archive.read(), users, how=how)
    assert "Exchange" not in get_operators_before(
        joined_df.groupBy().count(), "ShuffledHashJoin"
    )
    expected_df = lookup(ratings, users, how=how)
    assert_same_rows(joined_df.select(*expected_df.columns).exceptAll(expected_df), [])
    assert joined_df.count() == expected_df.count()


def test_sort_merge_join_fallback_does_not_shuffle_ratings(archive, users, monkeypatch):
    monkeypatch.setattr("starcast.operators.lookup.MAX_HASHED_PARTITION_BYTES", 0)
    assert "Exchange" not in get_operators_before(
        lookup(archive.read("test"), users), "SortMergeJoin"
    )


def test_hot_users_are_split_across_buckets(archive, users):
    joined_df = checkpoint(lookup(archive.read(), users))
    assert (
        joined_df.rdd.getNumPartitions() == BUCKETS
        and largest_partition_share(joined_df) < 0.15
    )
    assert {row.user_id for row in archive.version.read("split_users").collect()} == {
        None,
        HOT_USER,
    }


def test_join_is_correct_after_union_with_other_archive_or_unarchived_rows(
    archive, ratings, users, store
):
    other_df = archive_ratings(
        {"more": ratings.selectExpr("* EXCEPT (user_id)", "12L AS user_id")}, store, 3
    ).read()
    for extra_df in (other_df, ratings):
        joined_df = lookup(
            archive.read().unionByName(extra_df, allowMissingColumns=True), users
        )
        is_correct = "tenfold <=> CASE WHEN user_id IS NULL THEN -10 WHEN user_id BETWEEN 0 AND 1499 THEN user_id * 10 END"
        assert_same_rows(
            joined_df.selectExpr("count(*)", f"bool_and({is_correct})"),
            [(240_000, True)],
        )


def test_per_user_aggregation_completes_before_any_shuffle(archive, ratings):
    sums_df = sum_by_key(archive.read(), "user_id", n="1L", total="rating")
    assert "Exchange" not in get_operators_before(sums_df, "HashAggregate", skipped=1)
    assert_same_rows(sums_df, sum_by_key(ratings, "user_id", n="1L", total="rating"))


@pytest.mark.parametrize(
    "threshold", ["-1", "16k"], ids=["nothing broadcast", "only movies broadcast"]
)
def test_model_joins_user_effects_without_shuffling_ratings(
    spark, archive, ratings, threshold, monkeypatch
):
    movies_df = spark.range(53).selectExpr(
        "id AS movie_id", "'T (1990)' AS title", "string(id % 3) AS genres"
    )
    original_fn = additive._unexplained
    residual_dfs = []
    monkeypatch.setattr(
        additive,
        "_unexplained",
        lambda *args: residual_dfs.append(original_fn(*args)) or residual_dfs[-1],
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        catalogue = as_catalogue(movies_df)
        model = fit_additive_model(archive.read("train"), catalogue)
        assert not model.effects[USER].select("b_u").fits_broadcast
        for df in (
            residual_dfs[0].groupBy().sum("total"),
            model.score(archive.read("test"), catalogue),
        ):
            assert "Exchange" not in get_operators_before(df, "ShuffledHashJoin")
    assert_same_rows(
        model.listing(),
        fit_additive_model(ratings.where("rating_id % 11 > 0"), catalogue).listing(),
    )


def test_split_and_year_filters_prune_partitions(archive, ratings):
    single_year_df = archive.read("test", years=(2001, 2001))
    scan = get_operators_above_scan(single_year_df, SLOT)[0]
    assert all(
        column in scan.metadata().apply("PartitionFilters")
        for column in ("split", "year")
    )
    expected_count = ratings.where(
        "rating_id % 11 = 0 AND rating_id DIV 40000 = 1 AND ts IS NOT NULL"
    ).count()
    assert get_scan_metrics(archive.read("test", years=(2001, 2001)), SLOT) == {
        "numFiles": 16,
        "numOutputRows": expected_count,
    }
    assert (
        archive.contents().where("split = 'test' AND year = 2001").first().n
        == expected_count
    )
    assert (
        3 * BUCKETS
        < get_scan_metrics(archive.read("test"), SLOT)["numFiles"]
        <= 4 * BUCKETS
    )


def test_time_range_filter_prunes_year_partitions(archive, ratings):
    start_ts = YEAR_2000_TS + SECONDS_PER_YEAR // 2 + 1
    end_ts = YEAR_2000_TS + 3 * SECONDS_PER_YEAR // 2 + 1
    assert (
        get_scan_metrics(archive.during(start_ts, end_ts, "test"), SLOT)["numFiles"]
        == 2 * BUCKETS
    )
    assert (
        archive.during(start_ts, end_ts).count()
        == ratings.where(f"ts >= {start_ts} AND ts < {end_ts}").count()
    )
    assert (
        archive.during(-(2**62), 2**62).count()
        == ratings.where("ts IS NOT NULL").count()
    )


def test_user_filter_prunes_buckets(archive, ratings):
    # Spark prunes buckets in any scan, but only reports the pruning for a bucketed scan.
    scan = get_operators_above_scan(
        sum_by_key(archive.of_users([99]), "user_id", n="1L"), SLOT
    )[0]
    assert scan.metadata().apply("SelectedBucketsCount") == f"1 out of {BUCKETS}"
    counts_df = archive.of_users([0, 99, HOT_USER, 10**9]).groupBy("user_id").count()
    assert_same_rows(
        counts_df,
        ratings.where(f"user_id IN (0, 99, {HOT_USER})").groupBy("user_id").count(),
    )


def test_reading_one_split_scans_only_its_partition(spark, awkward_dir, store):
    ratings_df = DataFolder(spark, awkward_dir).ratings
    store.publish({"ratings": with_split(ratings_df)}, layout=Layout(["split"]))
    stored_df = Store(spark, store.path).current().read("ratings")
    for name, split_df in split_three_ways(ratings_df).items():
        assert (
            get_scan_metrics(stored_df.where(f"split = '{name}'"), "split")[
                "numOutputRows"
            ]
            == split_df.count()
        )
        assert_same_rows(stored_df.where(f"split = '{name}'").drop("split"), split_df)
