"""The ``foreachBatch`` runner shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    The checkpoint and the job's tables are stored under ``root``, so a job created with the same root resumes.
    Spark replays an interrupted batch on restart, so ``apply_batch`` must be idempotent.
    """

    stream: DataFrame
    root: str
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._writer().trigger(processingTime=every).start()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply_batch
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint")
