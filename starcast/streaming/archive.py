"""Incremental archive updates from the rating feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.plans.archive import update_archive
from starcast.sources.scratch import new_scratch_path
from starcast.sources.store import Store
from starcast.streaming.batches import start_foreach_batch


def start_archiving(
    feed_df: DataFrame, store: Store, every: str | None = None, predicate: str = "true"
) -> StreamingQuery:
    """Merge each micro-batch into the store's archive with ``update_archive``. The archive must already exist.

    The stream is stateless because the archive tracks its messages, so replaying a batch after a restart is
    idempotent. Each batch rewrites the year partitions it affects, so few large batches cost less than many small ones.
    """
    store.current()

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        # Stage the batch so that the source is read only once and the merge can use adaptive query execution.
        batch_df.write.parquet(
            staging_path := new_scratch_path(store.spark, "messages")
        )
        update_archive(
            store.spark.read.schema(batch_df.schema).parquet(staging_path),
            store,
            predicate,
        )

    return start_foreach_batch(feed_df, store, merge_batch, every)
