"""Partitioning and bucketing of stored tables, to reduce scans and shuffles in downstream jobs."""

import uuid
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.sources.files import StorageDirectory

# Placeholder that Spark uses in directory names for a null partition value.
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Physical table layout: partitioned by ``partition_by`` and bucketed by ``bucket_by`` into ``buckets`` buckets.

    Filters on the partition columns benefit from partition pruning. Joins and aggregations on the bucket
    column read each bucket in one task and need no shuffle. Spark keeps bucketing metadata only in its
    catalog, so any session that reads a bucketed table registers it as an external table.

    The catalog also supports custom partition locations, so a bucketed table can reuse other tables' partitions.
    ``borrowed`` maps each such partition directory to its source table's path, relative to this table.
    """

    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 1
    token: str = field(default_factory=lambda: uuid.uuid4().hex)
    borrowed: Mapping[str, str] = field(default_factory=dict)

    def for_next_table(
        self, reused_partitions: Mapping[str, str] | None = None
    ) -> "Layout":
        """Return a layout with the same partitioning and bucketing but a separate catalog entry."""
        return Layout(
            self.partition_by,
            self.bucket_by,
            self.buckets,
            borrowed=reused_partitions or {},
        )

    def own_folders(self, spark: SparkSession, path: str) -> list[str]:
        """List the partition directories stored under the table's path, relative to it."""
        partition_dirs = [""]
        for column in self.partition_by:
            entries = (
                (directory, name)
                for directory in partition_dirs
                for name in StorageDirectory(spark, path + directory).names()
            )
            partition_dirs = [
                f"{directory}/{name}"
                for directory, name in entries
                if name.startswith(f"{column}=")
            ]
        return [directory.lstrip("/") for directory in partition_dirs]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket column, if any, so each bucket is written as one file per partition directory."""
        return df.repartition(self.buckets, self.bucket_by) if self.bucket_by else df

    def write(self, df: DataFrame, path: str) -> None:
        """Write the output of ``arrange`` as Parquet to a new path."""
        writer = df.write.partitionBy(*self.partition_by)
        if not self.bucket_by:
            return writer.parquet(path)
        location = StorageDirectory(df.sparkSession, path).location
        bucketed_writer = writer.bucketBy(self.buckets, self.bucket_by).sortBy(
            self.bucket_by
        )
        bucketed_writer.saveAsTable(
            self._catalog_name(location), format="parquet", path=location
        )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read the table, restoring column order and metadata from ``schema``."""
        df = (
            self._from_catalog(spark, schema, path)
            if self.bucket_by
            else spark.read.schema(schema).parquet(path)
        )
        return df.select(
            *(
                F.col(column.name).alias(column.name, metadata=column.metadata)
                for column in schema
            )
        )

    def _from_catalog(
        self, spark: SparkSession, schema: StructType, path: str
    ) -> DataFrame:
        location = StorageDirectory(spark, path).location
        table_name = self._catalog_name(location)
        if not spark.catalog.tableExists(table_name):
            # Register under a staging name and rename last, so readers never see the table with missing partitions.
            staging_table = f"{table_name}_{uuid.uuid4().hex[:8]}"
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            spark.sql(
                f"""CREATE TABLE {staging_table} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}
                    CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS
                    LOCATION :location""",
                {"location": location},
            )
            if self.partition_by:
                spark.catalog.recoverPartitions(staging_table)
            if self.borrowed:
                self._add_borrowed(spark, staging_table, path)
            if not spark.catalog.tableExists(table_name):
                spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table_name}")
        return spark.table(table_name)

    def _add_borrowed(self, spark: SparkSession, table_name: str, path: str) -> None:
        clauses, params = [], {}

        def bind_param(value: str | None) -> str:
            if value is None:
                return "NULL"
            params[param_name := f"value_{len(params)}"] = value
            return f":{param_name}"

        for partition_dir, source_path in self.borrowed.items():
            source_dir = StorageDirectory(spark, f"{path}/{source_path}")
            # Fail fast, since Spark would silently read a missing partition as empty.
            if not source_dir.contains(partition_dir):
                raise FileNotFoundError(
                    f"The table in {path} needs {partition_dir} of {source_dir.location}"
                )
            spec = (
                f"{column} = {bind_param(value)}"
                for column, value in zip(
                    self.partition_by, parse_partition_values(partition_dir)
                )
            )
            clauses.append(
                f"PARTITION ({', '.join(spec)}) LOCATION {bind_param(f'{source_dir.location}/{partition_dir}')}"
            )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(clauses)}", params)

    def _catalog_name(self, location: str) -> str:
        return f"starcast_{self.token}_{zlib.crc32(location.encode()):08x}"


def parse_partition_values(partition_dir: str) -> tuple[str | None, ...]:
    """Parse a partition path such as ``split=working/year=2001`` into string values, with None for nulls."""
    values = (segment.partition("=")[2] for segment in partition_dir.split("/"))
    return tuple(
        None if value == _HIVE_NULL_PARTITION else unquote(value) for value in values
    )
