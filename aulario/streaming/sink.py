"""Exactly-once sink that writes streaming micro-batches to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aulario.sources.filesystem import FileSystem
from aulario.sources.warehouse import Change, Warehouse


@dataclass(frozen=True)
class TableStream:
    """A streaming DataFrame and the function that writes its micro-batches to a warehouse.

    The batch ID is committed in the same transaction as the data. If the job fails after that
    commit but before Spark checkpoints the batch, the replayed batch is detected and not written
    again. The checkpoint is stored inside the warehouse, so the two cannot be mismatched.

    Attributes:
        name: Checkpoint name. Streams with different names can share a warehouse, one at a time.
        rows: Streaming DataFrame. For an aggregation, each batch contains the updated rows.
        warehouse: Warehouse that holds the target tables.
        apply: Writes one batch, given the transaction, the DataFrame and the batch ID. It must
            evaluate the batch exactly once, since doing so updates the aggregation state.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    apply: Callable[[Change, DataFrame, int], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        checkpoint = f"{self.warehouse.folder}/checkpoints/{self.name}"
        has_checkpoint = FileSystem(self.warehouse.spark, checkpoint).exists(checkpoint)
        if self._last_batch() >= 0 and not has_checkpoint:
            raise FileNotFoundError(
                f"batches have been stored, but {checkpoint} is gone"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    @property
    def _progress(self) -> str:
        return f"last batch of {self.name}"

    def _last_batch(self) -> int:
        return self.warehouse.properties.get(self._progress, -1)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._last_batch():
            # The batch is already committed, but must still be evaluated to update Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Cleanup of data replaced by the previous batch is deferred to give readers time to finish.
        self.warehouse.free_space()
        with self.warehouse.change() as transaction:
            self.apply(transaction, batch_df, batch_id)
            transaction.properties[self._progress] = batch_id
