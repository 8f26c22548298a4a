"""A streaming query paired with its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crestcast.runtime import configured
from crestcast.session import STREAM_DEFAULTS, get_unset_defaults
from crestcast.sources.stored import BatchLog


class LiveTable:
    """Applies each micro-batch of ``stream_df`` to ``table`` exactly once.

    Spark checkpoints a micro-batch's offsets under the table's folder before running it, and on
    restart replays it with the same batch ID. ``process_batch`` receives that ID as a label, which
    the tables use to skip batches that are already committed.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        table: BatchLog,
        process_batch: Callable[[DataFrame, str], None],
    ):
        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if table.has(label):
                # Spark commits state only when the micro-batch is consumed, even on a replay.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, label)

        self.table = table
        self._writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{table.path}/_progress")
            .foreachBatch(on_batch)
        )

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, stop, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.table.read()

    def follow(self, trigger_interval: str = "5 minutes") -> StreamingQuery:
        """Keep processing new input until the returned query is stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        # A query copies the session config at startup, so the caller's can be restored afterwards.
        with configured(
            self.table.spark, get_unset_defaults(self.table.spark, STREAM_DEFAULTS)
        ):
            return self._writer.trigger(**trigger).start()
