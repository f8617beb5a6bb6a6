"""A ``foreachBatch`` sink for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.storage.scratch import passing_scratch
from tablewright.storage.tables import StoredTable
from tablewright.storage.upkeep import StaleFileCleaner, rebalance_key_ranges


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    target_tables: Sequence[StoredTable],
    checkpoint_location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, which must be idempotent.

    The query resumes from ``checkpoint_location``. It processes the available data and stops,
    unless ``every`` sets a trigger interval such as ``"1 minute"``. As it runs, it deletes
    intermediate results and stale files so they do not accumulate, and splits oversized key ranges
    in ``target_tables``.
    """
    cleaners = [StaleFileCleaner(table) for table in target_tables]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with passing_scratch(stream_df.sparkSession):
            batch_handler(batch_df)
        for table, cleaner in zip(target_tables, cleaners, strict=True):
            with table.lock:
                rebalance_key_ranges(table, table.written_partitions)
                table.written_partitions.clear()
            cleaner.tick()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    return writer.trigger(**trigger).start()
