"""End-to-end pipeline from raw text files to the model comparison and error report."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starcast.defaults import SEED
from starcast.plans.prepare import prepare_data_sets
from starcast.plans.report import write_error_report
from starcast.plans.train import train_and_validate
from starcast.sources.dumps import TextDump
from starcast.sources.store import Store, Version


@dataclass(frozen=True)
class FullRunResult:
    """The published output of the three stages."""

    data_sets: Version
    training: Version
    report: Version


def run_from_text(
    spark: SparkSession,
    rating_dump: TextDump,
    movie_dump: TextDump,
    output_path: str,
    seed: int = SEED,
) -> FullRunResult:
    """Run all stages, writing to the ``data_sets``, ``training`` and ``report`` stores under ``output_path``.

    Stages exchange data through stored tables, and each output is tagged with its lineage. A rerun
    therefore skips stages that are already complete for the current input and recomputes the rest.
    """
    data_sets_store, training_store, report_store = (
        Store(spark, f"{output_path}/{stage}")
        for stage in ("data_sets", "training", "report")
    )

    lineage = f"ratings {rating_dump.fingerprint(spark)}, movies {movie_dump.fingerprint(spark)}, seed {seed}"
    data_sets = data_sets_store.made_from(lineage)
    if data_sets is None:
        data_sets = prepare_data_sets(
            rating_dump, movie_dump, data_sets_store, seed=seed, tag=lineage
        )

    lineage = f"data_sets {data_sets.name} of {lineage}"
    training = training_store.made_from(lineage)
    if training is None:
        working = data_sets.read("working")
        validation = data_sets.read("validation")
        training = train_and_validate(
            working, validation, None, training_store, seed=seed, tag=lineage
        ).version

    lineage = f"training {training.name} of {lineage}"
    report = report_store.made_from(lineage) or write_error_report(
        training, report_store, tag=lineage
    )
    return FullRunResult(data_sets, training, report)
