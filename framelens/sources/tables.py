"""Readers for a folder of Parquet tables, each a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# A stream with a large backlog processes it in micro-batches of roughly this size.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table. Pass the required columns as ``schema`` to skip the schema inference job."""
    return spark.read.load(f"{folder}/{name}.parquet", "parquet", schema)


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Return a file stream reader. Unlike Spark's default, it accepts files over a week late."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    reader = file_stream_reader(spark, max_bytes_per_batch).schema(schema)
    return reader.parquet(table_glob_pattern(folder, name))


def table_glob_pattern(folder: str, name: str) -> str:
    """Return a table's path as a glob, the only way a file stream can read a single file."""
    return f"{folder}/{{{name}}}.parquet"
