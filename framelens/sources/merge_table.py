"""A merge-on-read table that supports small upserts without rewriting existing data.

Each update is a Parquet folder that becomes visible only when a new version references it::

    <path>/000001-archive/          base snapshot: all rows at a point in time
    <path>/000002-batch-7/          delta: changed rows
    <path>/_versions/000002.json    manifest of active folders, written last
    <path>/_tags/archive            one empty marker file per earlier update

An interrupted write therefore leaves the previous state readable, nothing is modified in place, and
opening a table reads one small file regardless of history length. Only one job may write at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framelens.operators.lookup import fits_broadcast
from framelens.runtime import get_file_system
from framelens.sources.versions import VersionLog

MAX_PARTS = 32

# Compaction rewrites the whole table, so defer it until the deltas reach this fraction of the base.
MIN_SHARE_TO_COMPACT = 0.1


class MergeTable:
    """A table whose rows with the same non-null ``key`` are combined by ``merge``.

    ``merge`` must preserve the schema and never combine rows with different keys. Its result must
    not depend on row order or on whether some rows were already merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._key = list(key)
        self._merge = merge
        self._files, self._root = get_file_system(spark, self._path)
        self._log = VersionLog(spark, f"{self._path}/_versions")
        self._version, manifest = self._log.latest()
        self._folders, self._last_tag = (
            (manifest["folders"], manifest["tag"]) if manifest else ([], None)
        )

    def has(self, tag: str) -> bool:
        """Return whether an update with this tag has been committed."""
        return tag == self._last_tag or self._files.exists(
            self._root.suffix(f"/_tags/{tag}")
        )

    def read(self) -> DataFrame:
        """Read the current rows. Unchanged rows skip the shuffle when few keys have changed."""
        base = self._scan(self._folders[:1])
        deltas = self._scan(self._folders[1:])
        if len(self._folders) <= 1:
            return base
        changed_keys = deltas.select(*self._key)
        if not fits_broadcast(changed_keys):
            return self._merge(base.union(deltas))
        matched = base.join(F.broadcast(changed_keys), self._key, "semi")
        unmatched = base.join(F.broadcast(changed_keys), self._key, "anti")
        return self._merge(deltas.unionByName(matched)).unionByName(unmatched)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows whose key is in ``keys_df``, merging only those rows."""
        stored = self._scan(self._folders)
        keys = keys_df.select(*self._key)
        if not self._folders:
            return stored
        keys = F.broadcast(keys) if fits_broadcast(keys) else keys
        return self._merge(stored.join(keys, self._key, "semi"))

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Upsert ``rows``, which must be pre-merged. A no-op if ``tag`` is already committed."""
        if self.has(tag):
            return
        if len(self._folders) > MAX_PARTS and not self.compact_if_worthwhile():
            self._commit(
                self._folders[:1],
                self._merge(self._scan(self._folders[1:])),
                "combined",
            )
        self._commit(self._folders, rows, tag)

    def upsert_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert idempotently from ``foreachBatch``, which may replay a batch after a restart."""
        tag = f"batch-{batch_id}"
        if self.has(tag):
            # Streaming state only advances if the batch is evaluated, so evaluate replays too.
            rows.write.save(format="noop", mode="append")
        self.upsert(rows, tag)

    def compact(self) -> None:
        """Write the merged rows as a new base snapshot, so reads are a plain scan again."""
        if len(self._folders) > 1:
            self._commit([], self.read(), "compacted")

    def compact_if_worthwhile(self) -> bool:
        """Compact and return True, unless the deltas are small relative to the base."""
        paths = [self._root.suffix(f"/{folder}") for folder in self._folders]
        sizes = [self._files.getContentSummary(path).getLength() for path in paths]
        should_compact = sum(sizes[1:]) >= MIN_SHARE_TO_COMPACT * sum(sizes[:1])
        if should_compact:
            self.compact()
        return should_compact

    def superseded(self) -> list[str]:
        """List the data folders that new readers no longer use, for a retention job to delete."""
        statuses = self._files.globStatus(self._root.suffix("/[0-9]*-*")) or []
        unreferenced = {status.getPath().getName() for status in statuses} - set(
            self._folders
        )
        obsolete = [
            name
            for name in unreferenced
            if int(name.partition("-")[0]) <= self._version
        ]
        return [f"{self._path}/{name}" for name in sorted(obsolete)]

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, retained_folders: list[str], rows: DataFrame, tag: str) -> None:
        version = self._version + 1
        folders = [*retained_folders, f"{version:06d}-{tag}"]
        rows.write.parquet(f"{self._path}/{folders[-1]}", mode="overwrite")
        if self._last_tag is not None:
            self._files.create(self._root.suffix(f"/_tags/{self._last_tag}")).close()
        self._log.add(version, {"folders": folders, "tag": tag})
        self._version, self._folders, self._last_tag = version, folders, tag
