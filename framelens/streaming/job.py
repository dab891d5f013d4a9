"""Base class for streaming jobs, handling the output folder, checkpoint and trigger."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from framelens.runtime import default_settings
from framelens.sources.results import ResultFolder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming job that writes the result ``name`` to a folder that other jobs may share.

    When restarted with the same folder, it resumes from its checkpoint.
    """

    def __init__(self, output: ResultFolder, name: str):
        self.spark = output.spark
        self.path = output.path_of(name)
        self.checkpoint = output.subfolder("checkpoints").path_of(name)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", self.checkpoint)
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
