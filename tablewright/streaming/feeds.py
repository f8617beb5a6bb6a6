"""Replay a stored table as a file stream to backfill or test a streaming job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.basics import count_true
from tablewright.storage.scratch import parquet_writer
from tablewright.storage.workspace import Workspace

DEFAULT_DELIVERY_COUNT = 3


class Feed:
    """A file stream source that delivers a table's rows to a landing folder in batches.

    Rows arrive roughly ordered by the numeric column ``in_order_of``, or unordered if it is omitted.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        rows: DataFrame,
        in_order_of: str | None = None,
        num_batches: int = DEFAULT_DELIVERY_COUNT,
    ):
        self.deliveries = num_batches
        self._waiting = workspace.folder / "feeds" / name / "waiting"
        self._landing = (workspace.folder / "feeds" / name / "landing").create()
        if in_order_of is None:
            batch_index = pmod(xxhash64(*rows.columns), lit(num_batches))
        else:
            probabilities = [i / num_batches for i in range(1, num_batches)]
            boundaries = rows.approxQuantile(
                in_order_of, probabilities, relativeError=0.01
            )
            batch_index = count_true(
                col(in_order_of) > boundary for boundary in boundaries
            )
        batched_df = rows.withColumn("delivery", batch_index)
        parquet_writer(batched_df).partitionBy("delivery").save(self._waiting.path)
        reader = workspace.spark.readStream.schema(rows.schema)
        self.stream = reader.option("recursiveFileLookup", "true").parquet(
            self._landing.path
        )

    def deliver(self, batch_index: int) -> None:
        """Move the batch with the given zero-based index into the landing folder."""
        for folder in self._waiting.subfolders():
            if folder.name == f"delivery={batch_index}":
                folder.move_to(self._landing / f"delivery_{batch_index}")


def replay(feeds: Sequence[Feed], start_query: Callable[[], StreamingQuery]) -> None:
    """Deliver each batch in order, restarting the query from its checkpoint to process it."""
    for batch_index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(batch_index)
        start_query().awaitTermination()
