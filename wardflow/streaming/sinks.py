"""Exactly-once sinks that commit each micro-batch as one store release."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardflow.storage.store import Draft, Store

log = logging.getLogger(__name__)


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Draft], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to the store. The caller sets the trigger and starts it.

    The batch id is committed atomically with the release. When Spark replays a batch after a restart,
    it is either skipped as already committed or applied to tables that contain no partial writes from it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().batch_id:
            # Stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.release() as draft:
            draft.batch_id = batch_id
            apply_batch(batch_df, draft)
        log.info("Batch %d is release %d of %s", batch_id, draft.number, store.root)

    checkpoint_dir = f"{store.root}/checkpoint"
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def build_upsert_writer(
    aggregate_df: DataFrame, store: Store, table_name: str, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that syncs a table with a streaming aggregate by upserting each batch's updated rows."""
    return build_store_writer(
        aggregate_df,
        store,
        lambda batch_df, draft: draft.upsert(table_name, batch_df, key_columns),
        "update",
    )
