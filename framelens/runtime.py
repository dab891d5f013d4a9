"""Spark runtime helpers for shared storage, caching and concurrent actions."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

Store = Callable[[DataFrame], DataFrame]

MAX_PARALLEL_ACTIONS = 8

# Without this, Spark keeps unused shuffle files until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset and get a temporary folder, which
    lasts as long as the Python process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="framelens-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/framelens/{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared storage that survives executor loss."""
    return _stored(df, new_work_folder_path(df.sparkSession, purpose), compression)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = new_work_folder_path(spark, purpose)
    fs, path = get_file_system(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose intermediate tables are deleted on exit.

    Each table's shuffle files are cleaned up as soon as it is written.
    """
    with scratch_folder(spark, purpose) as folder:

        def store(df: DataFrame) -> DataFrame:
            with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return _stored(df, f"{folder}/{uuid.uuid4().hex}")

        yield store


def _stored(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly so concurrent readers do not occupy cores while waiting for it.
    """
    df.persist(level)
    try:
        df.select().write.save(format="noop", mode="append")
        yield df
    finally:
        df.unpersist()


def run_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    limit: int = MAX_PARALLEL_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Actions inherit the caller's job group and scheduler pool. A failure cancels pending actions.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def once(action: Callable[[], T]) -> Callable[[], T]:
    """Memoise ``action`` across threads: the first caller runs it while the others block."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so the JVM can read it without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )
