"""Exactly-once publishing of streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.sql import named_columns
from starcast.kernels.repeats import deduplicate_batches
from starcast.sources.layers import MergeRule
from starcast.sources.store import Store, Version

# Duplicates can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Callback that writes a micro-batch's output tables to an uncommitted version.
BatchWriter = Callable[[DataFrame, Version], None]


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, without a watermark. Keys must be non-null, and only they are stored in state."""
    return df.mapInArrow(
        lambda batches: deduplicate_batches(batches, key), df.schema
    ).dropDuplicates([key])


def start_versioned_stream(
    df: DataFrame, store: Store, write_batch: BatchWriter, every: str | None = None
) -> StreamingQuery:
    """Start a query that commits each micro-batch as a new version of the store.

    The version is tagged with the batch id, and all its tables are committed atomically. On restart
    Spark replays the last batch, which is skipped if it was committed and reprocessed in a new
    directory otherwise.

    The query stops once it has processed the input available at its start. With a trigger interval such as
    ``every="1 minute"`` it keeps running instead. Uses RocksDB unless the session configures a state store provider.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        if store.made_from(tag):
            # Upstream stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        version = store.begin(tag)
        write_batch(batch_df, version)
        store.commit(version)

    for setting, value in STATE_STORE_SETTINGS.items():
        df.sparkSession.conf.set(setting, df.sparkSession.conf.get(setting, value))
    return start_foreach_batch(df, store, publish_batch, every)


def start_foreach_batch(
    df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id, at least once. The checkpoint is kept in the store."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{store.path}/_progress")


def stage_batch(batch_df: DataFrame, version: Version) -> DataFrame:
    """Write a micro-batch to the staging table ``received`` and read it back.

    The source is then read only once, and downstream processing runs as regular batch jobs with
    adaptive query execution.
    """
    version.write({"received": batch_df})
    return version.read("received")


def update_running_totals(
    store: Store, version: Version, table: str, deltas_df: DataFrame
) -> None:
    """Add deltas to a table of running totals. The first column of ``deltas_df`` is the key; the others are summed."""
    key, *value_columns = deltas_df.columns
    sums_df = deltas_df.groupBy(key).agg(
        *named_columns(**{column: f"sum({column})" for column in value_columns})
    )
    store.amend(version, table, sums_df, MergeRule(key, summed=True))
