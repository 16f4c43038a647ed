"""Access to the input data shared by most queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.numeric import is_on_scale
from starcast.models.additive import (
    FULL_MODEL,
    GENRES,
    AdditiveModel,
    Term,
    fit_additive_model,
)
from starcast.models.features import as_catalogue
from starcast.operators.lookup import Dimension
from starcast.plans.archive import VALIDATION, WORKING, RatingArchive, archive_ratings
from starcast.plans.ingest import restore_dump
from starcast.sources.dumps import TextDump
from starcast.sources.scratch import new_scratch_path
from starcast.sources.store import Store
from starcast.sources.tables import BYTES_PER_BATCH, read_table, stream_table


class DataFolder:
    """Per-query reader for a folder of input tables. Both rating sets are read from ``archive`` if one is given."""

    def __init__(
        self, spark: SparkSession, path: str, archive: RatingArchive | None = None
    ):
        self.spark = spark
        self.path = path
        self.archive = archive

    def table(self, name: str) -> DataFrame:
        """Read a table without filtering."""
        return read_table(self.spark, self.path, name)

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_table(self.spark, self.path, name, bytes_per_batch)

    def dump(self, name: str) -> TextDump:
        """Restore the original text files from a table of raw lines."""
        return restore_dump(self.table(name), new_scratch_path(self.spark, name))

    def new_store(self, label: str) -> Store:
        """Create an empty store for a job's output."""
        return Store(self.spark, new_scratch_path(self.spark, label))

    @cached_property
    def ratings(self) -> DataFrame:
        """The working set, excluding out-of-range ratings."""
        return (
            self.archive.read(WORKING) if self.archive else self.table("ratings")
        ).where(is_on_scale())

    @cached_property
    def holdout(self) -> DataFrame:
        """The validation set, excluding out-of-range ratings."""
        return (
            self.archive.read(VALIDATION)
            if self.archive
            else self.table("holdout_ratings")
        ).where(is_on_scale())

    @cached_property
    def catalogue(self) -> Dimension:
        """The movie dimension table used for lookups."""
        return as_catalogue(self.table("movies"))

    def archived(
        self, store: Store | None = None, num_buckets: int | None = None
    ) -> "DataFolder":
        """Archive the working and validation sets and return a ``DataFolder`` that reads them from the archive."""
        datasets = {WORKING: self.ratings, VALIDATION: self.holdout}
        return DataFolder(
            self.spark,
            self.path,
            archive_ratings(datasets, store or self.new_store("archive"), num_buckets),
        )

    def fit(self, terms: Sequence[Term] = FULL_MODEL) -> AdditiveModel:
        """Fit the additive model on the working set."""
        return fit_additive_model(
            self.ratings, self.catalogue if GENRES in terms else None, terms
        )

    def saved_model(self, terms: Sequence[Term] = FULL_MODEL) -> AdditiveModel:
        """Fit, save and reload the model so that it has no lineage back to the training data."""
        return AdditiveModel.load(self.fit(terms).save(self.new_store("model")))

    def scored_holdout(self, details: Sequence[str] = ()) -> DataFrame:
        """Score the validation set with the full model fitted on the working set."""
        return self.fit().score(self.holdout, self.catalogue, details=details)
