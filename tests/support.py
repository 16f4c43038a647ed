"""Helpers for writing small test datasets and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import StorageDirectory
from starcast.sources.scratch import get_checkpoint_dir
from starcast.sources.tables import SCHEMAS

# Two values rounded independently to nine decimals can differ by one unit in the last place.
TOLERANCE = 2e-9

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def add_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to the data directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows in a deterministic order that is robust to small floating-point differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value + math.pi * 1e-8, 6)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that two results contain the same multiset of rows, comparing floats within the tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                abs(a - b) <= tolerance or repr(a) == repr(b) if both_floats else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a SQL query."""
    actual = df.toArrow()
    expected = sql(data_dir, query)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def get_operators_above_scan(df: DataFrame, column: str) -> list:
    """Execute a DataFrame and return its physical operators from the scan of the table with `column` to the root."""
    df.collect()

    def find_scan_path(node) -> list | None:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return (
                [node]
                if column in list(node.relation().schema().fieldNames())
                else None
            )
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return find_scan_path(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        child_paths = (
            find_scan_path(node.children().apply(i))
            for i in range(node.children().size())
        )
        return next(([*path, node] for path in child_paths if path), None)

    return find_scan_path(df._jdf.queryExecution().executedPlan())


def get_scan_metrics(df: DataFrame, column: str) -> dict[str, int]:
    """Execute a DataFrame and return the file and row counts for the scan of the table with `column`."""
    metrics = get_operators_above_scan(df, column)[0].metrics()
    return {name: metrics.apply(name).value() for name in ("numFiles", "numOutputRows")}


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written by an already collected DataFrame, excluding cache materialization."""

    def count_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(node.plan())
        num_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return num_records + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_records(df._jdf.queryExecution().executedPlan())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def list_checkpoint_dirs(spark: SparkSession) -> set[str]:
    """Return the names of the session's checkpoint directories currently on disk."""
    get_checkpoint_dir(spark)
    return set(StorageDirectory(spark, spark.sparkContext.getCheckpointDir()).names())


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
