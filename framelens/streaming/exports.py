"""Streaming ingestion of CSV exports from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framelens.plans.ingest import LEDGER_COUNTS, LEDGER_SCHEMA, load_lines
from framelens.sources.csv_files import scan_blocks
from framelens.sources.merge_table import MergeTable
from framelens.sources.results import ResultFolder
from framelens.sources.tables import MAX_BYTES_PER_BATCH, file_stream_reader
from framelens.streaming.job import StreamJob


class ExportLoader(StreamJob):
    """Appends each new file to ``lines`` as frames or quarantined lines. The result is the ledger.

    Files or file parts must appear atomically, for example by being renamed into the folder. Each
    batch writes its own partition of ``lines``, overwritten on replay, and updates the ledger last.
    """

    def __init__(
        self,
        input_folder: str,
        output: ResultFolder,
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    ):
        super().__init__(output, "ledger")
        self._input_folder = input_folder
        self._lines = output.subfolder("lines")
        self._blocks = scan_blocks(
            file_stream_reader(self.spark, max_bytes_per_batch), input_folder
        )
        self._ledger = MergeTable(
            self.spark, self.path, LEDGER_SCHEMA, ["file_name"], _aggregate_by_file
        )

    def writer(self) -> DataStreamWriter:
        return self._blocks.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        return self._ledger.read()

    def _load(self, blocks: DataFrame, batch_id: int) -> None:
        tables = load_lines(
            blocks, self._input_folder, self._lines, f"batch={batch_id}"
        )
        self._ledger.upsert_batch(tables.ledger, batch_id)


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    """Sum the ledger counts per file, since its parts may arrive in different batches."""
    return entries.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in LEDGER_COUNTS)
    )
