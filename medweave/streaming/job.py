"""Base class for streaming jobs, covering the output folder, checkpointing and query execution."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from medweave.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Transforms input streams into changes and writes each micro-batch to the tables under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame of changes from the input streams."""

    @abstractmethod
    def store(self, changes: DataFrame) -> None:
        """Write one micro-batch. The batch is replayed if the job stopped before Spark committed it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as ``1 minute``."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_batch)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _store_batch(self, changes: DataFrame, _batch_id: int) -> None:
        changes.persist()
        try:
            with scratch_scope(changes.sparkSession):
                self.store(changes)
        finally:
            changes.unpersist()
