"""Shared micro-batch runner for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardsight import runtime
from wardsight.sources import filesystem
from wardsight.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch to ``table`` via ``absorb`` and checkpoints under ``output``.

    On restart, Spark replays the uncommitted batch. Every ``absorb`` callback is an idempotent upsert, so no
    rows are lost or duplicated. No job sets a watermark, so late data is never dropped.
    """

    stream: DataFrame
    absorb: Callable[[DataFrame], None]
    table: KeyedTable
    output: str

    def drain(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.table.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per ``interval``."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", filesystem.join(self.output, "progress"))
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch: DataFrame, _batch_id: int) -> None:
        with runtime.scratch_scope(batch.sparkSession):
            self.absorb(batch)
