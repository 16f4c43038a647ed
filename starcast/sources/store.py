"""Versioned storage of job outputs as numbered directories of Parquet tables.

::

    <store>/v00000001/<table>/part-*.parquet
    <store>/v00000001/_manifest.json

Writing the manifest commits a version, and readers ignore directories without one. A rerun therefore
replaces all of a job's tables atomically, and an interrupted job leaves the previous version current.
Nothing is ever overwritten or deleted. A store supports only one writer at a time.

A table can have a ``Layout`` of partitions and buckets, which the manifest records for readers.

A version can also update a keyed table incrementally with ``Store.amend``. It then holds only the changes,
and its manifest lists the earlier versions whose layers are merged with them on read.
"""

import json
import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from starcast.functions.sql import named_columns
from starcast.session import run_concurrently
from starcast.sources.files import StorageDirectory
from starcast.sources.layers import MergeRule, count_layers_to_keep
from starcast.sources.layout import Layout, parse_partition_values
from starcast.sources.scratch import materialise
from starcast.sources.sizes import Size

MANIFEST_FILE = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Version:
    """A set of tables committed together. ``tag`` identifies their input, and ``notes`` holds job metadata."""

    spark: SparkSession
    path: str
    tag: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The version's directory name within its store."""
        return self.path.rpartition("/")[2]

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.tables[table]["schema"])

    def layers(self, table: str) -> dict[str, Size]:
        """Return a table's layer sizes, as measured on write, keyed by version name and ordered oldest first."""
        entry = self.tables[table]
        return {
            name: Size(**size)
            for name, size in {
                **entry.get("beneath", {}),
                self.name: entry["size"],
            }.items()
        }

    def needed_versions(self) -> set[str]:
        """Return the names of this version and all versions whose files it references. Others may be expired."""
        partition_refs = (
            entry.get("layout", {}).get("borrowed", {})
            for entry in self.tables.values()
        )
        referenced_versions = {
            path.split("/")[-2] for refs in partition_refs for path in refs.values()
        }
        return referenced_versions.union([self.name], *map(self.layers, self.tables))

    def size(self, table: str) -> Size:
        """Return a table's size, which is an upper bound if it has multiple layers."""
        return sum(self.layers(table).values(), Size(0))

    def read(self, table: str) -> DataFrame:
        """Read a table, merging its layers if it has more than one."""
        layer_dfs = [self.read_layer(table, name) for name in self.layers(table)]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        return MergeRule(**self.tables[table]["rule"]).merge(
            layer_dfs, self._changed_rows(table)
        )

    def read_for_scans(self, table: str, *columns: str) -> DataFrame:
        """Read columns for repeated scans, materialising them if merging the layers requires a shuffle."""
        df = self.read(table).select(*columns)
        changed_row_count = self._changed_rows(table)
        if changed_row_count and MergeRule(**self.tables[table]["rule"]).shuffles(
            self.spark, changed_row_count
        ):
            return materialise(df, compact=True)
        return df

    def read_layer(self, table: str, version_name: str) -> DataFrame:
        """Read only the rows that the given version wrote to a table."""
        schema = self.schema(table)
        path = f"{self.path.rpartition('/')[0]}/{version_name}/{table}"
        if layout := self.tables[table].get("layout"):
            return Layout(**layout).read(self.spark, schema, path)
        return self.spark.read.schema(schema).parquet(path)

    def write(
        self, tables: Mapping[str, DataFrame], layout: Layout | None = None
    ) -> None:
        """Write tables concurrently to an uncommitted version, by default without partitioning or bucketing."""
        run_concurrently(
            self.spark,
            *(partial(self._write, *item, layout) for item in tables.items()),
        )

    def replace_folders(
        self,
        table: str,
        base: "Version",
        partitions: Iterable[tuple],
        df: DataFrame,
        retained_row_count: int,
    ) -> None:
        """Add a bucketed table from ``base``, replacing the partitions whose values are in ``partitions`` with ``df``.

        The other partitions, which hold ``retained_row_count`` rows, are referenced in place rather than copied.
        """
        layout = Layout(**base.tables[table]["layout"])
        base_dirs = layout.own_folders(self.spark, f"{base.path}/{table}")
        refs = {
            **layout.borrowed,
            **dict.fromkeys(base_dirs, f"../../{base.name}/{table}"),
        }
        replaced = {
            tuple(None if value is None else str(value) for value in values)
            for values in partitions
        }
        retained_refs = {
            name: path
            for name, path in refs.items()
            if parse_partition_values(name) not in replaced
        }
        self._write(table, df, layout.for_next_table())
        size = self.size(table) + Size(retained_row_count, base.size(table).payload)
        self.tables[table] |= {
            "layout": asdict(layout.for_next_table(retained_refs)),
            "size": asdict(size),
        }

    def _changed_rows(self, table: str) -> int:
        return sum(size.rows for size in list(self.layers(table).values())[1:])

    def _write(self, table: str, df: DataFrame, layout: Layout | None) -> None:
        observation = Observation()
        path = f"{self.path}/{table}"
        entry = {"schema": df.schema.jsonValue()}
        size_metrics = named_columns(**Size.aggregates(df))
        if layout:
            layout.write(layout.arrange(df).observe(observation, *size_metrics), path)
            entry["layout"] = asdict(layout)
        else:
            df.observe(observation, *size_metrics).write.parquet(path)
        self.tables[table] = {
            **entry,
            "size": asdict(Size.from_totals(observation.get)),
        }


class Store:
    """The successive versions of one job's output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = StorageDirectory(spark, path)
        self.path = self._folder.path
        self._numbers = {
            int(name[1:])
            for name in self._folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        }
        self._complete: dict[int, Version] = {}

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            filter(None, map(self._if_complete, reversed(self._started()))), None
        )

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete version in {self.path}")
        return version

    def named(self, name: str) -> Version:
        """Return the committed version with this directory name."""
        version = self._if_complete(int(name[1:]))
        if version is None:
            raise FileNotFoundError(f"No complete version {name} in {self.path}")
        return version

    def made_from(self, tag: str) -> Version | None:
        """Return the latest committed version if it has this tag, so that callers can skip recomputing it."""
        version = self.latest()
        return version if version and version.tag == tag else None

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read a table from the latest committed version, or return an empty DataFrame if either is missing."""
        version = self.latest()
        return (
            version.read(table)
            if version and table in version.tables
            else self._read([], table, schema)
        )

    def read_appended(self, table: str, schema: str | StructType) -> DataFrame:
        """Read the union of a table's rows across all committed versions."""
        return self._read(map(self._if_complete, self._started()), table, schema)

    def begin(self, tag: str = "") -> Version:
        """Start a version in a new directory. Readers don't see it until it is committed."""
        return Version(
            self.spark,
            f"{self.path}/{_format_version_name(max(self._started(), default=0) + 1)}",
            tag,
        )

    def amend(
        self, version: Version, table: str, changes_df: DataFrame, rule: MergeRule
    ) -> None:
        """Merge ``changes_df`` (one row per key) into the current table as a new layer in an uncommitted version."""
        current = self.latest()
        layers = (
            list(current.layers(table).items())
            if current and table in current.tables
            else []
        )
        cutoff = count_layers_to_keep([size.rows for _, size in layers])
        layers_to_compact = [
            current.read_layer(table, name) for name, _ in layers[cutoff:]
        ]
        version.write({table: rule.merge([*layers_to_compact, changes_df], math.inf)})
        version.tables[table] |= {
            "rule": asdict(rule),
            "beneath": {name: asdict(size) for name, size in layers[:cutoff]},
        }

    def commit(self, version: Version) -> Version:
        """Write a version's manifest, making it the current version."""
        manifest = json.dumps(
            {"tag": version.tag, "notes": version.notes, "tables": version.tables},
            indent=1,
        )
        self._folder.create_text(f"{version.name}/{MANIFEST_FILE}", manifest)
        return version

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        tag: str = "",
        layout: Layout | None = None,
    ) -> Version:
        """Write the tables to a new version and commit it."""
        version = self.begin(tag)
        version.write(tables, layout)
        return self.commit(version)

    def _read(
        self, versions: Iterable[Version | None], table: str, schema: str | StructType
    ) -> DataFrame:
        paths = [
            f"{version.path}/{table}"
            for version in versions
            if version and table in version.tables
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _started(self) -> list[int]:
        """Return all version numbers, committed or not. They are consecutive, so new ones are found without listing."""
        while self._folder.contains(
            _format_version_name(next_number := max(self._numbers, default=0) + 1)
        ):
            self._numbers.add(next_number)
        return sorted(self._numbers)

    def _if_complete(self, number: int) -> Version | None:
        manifest_path = f"{_format_version_name(number)}/{MANIFEST_FILE}"
        if number not in self._complete and self._folder.contains(manifest_path):
            manifest = json.loads(self._folder.read_text(manifest_path))
            self._complete[number] = Version(
                self.spark, f"{self.path}/{_format_version_name(number)}", **manifest
            )
        return self._complete.get(number)


def _format_version_name(number: int) -> str:
    return f"v{number:08d}"
