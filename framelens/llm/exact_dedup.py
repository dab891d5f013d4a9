"""Exact deduplication as a stateful stream over a folder of Parquet files.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each
group keeps the text with the most code points, breaking ties by the smallest ``doc_id`` (nulls
last) and then by position in the file.

The stream stores one state entry per SHA-256 digest in RocksDB, with no expiry: the id of the kept
document, the duplicate count, and the locator (file and row) of the first text seen. Rows are
pre-aggregated before the shuffle, so a text with a billion copies does not become a hot key. The
state holds no text. When a document matches an existing digest, both texts are fetched by locator
and compared in full to detect hash collisions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framelens.llm.words import WHITE_SPACE
from framelens.operators.lookup import skew_safe_join
from framelens.runtime import (
    Store,
    get_file_system,
    materialize,
    scratch_folder,
    scratch_tables,
    new_work_folder_path,
)
from framelens.sources.results import ResultFolder
from framelens.sources.tables import file_stream_reader
from framelens.streaming.job import StreamJob

# Each batch rereads the files its digest matches point to, so large batches clear a backlog faster.
MAX_BYTES_PER_BATCH = 16 * 2**40

# Maximum number of paths in the file filter used to fetch texts; above this, all files are scanned.
MAX_LISTED_FILES = 5_000

_INPUT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_PRIORITY_TYPE = f"struct<shortness: int, is_nameless: boolean, doc_id: bigint, locator: {_LOCATOR_TYPE}>"
_ARRIVALS_SCHEMA = (
    f"digest string, text_sha256 string, claim {_PRIORITY_TYPE}, keeper {_PRIORITY_TYPE}, group_size bigint, "
    "variant string"
)


class ExactDeduplicator(StreamJob):
    """Streaming job that deduplicates the Parquet files at ``source``.

    The files must be immutable and contain ``doc_id`` and ``text``. Restarting with the same
    ``output`` processes only new files. ``digest_length``, in hex digits, trades state size against
    hash collisions; it does not affect the results.
    """

    def __init__(self, source: str, output: ResultFolder, digest_length: int = 32):
        super().__init__(output, "arrivals")
        self._source = source
        self._digest_length = digest_length
        fs, path = get_file_system(self.spark, self.path)
        fs.mkdirs(path)

    def writer(self) -> DataStreamWriter:
        docs = (
            file_stream_reader(self.spark, MAX_BYTES_PER_BATCH)
            .schema(_INPUT_SCHEMA)
            .parquet(self._source)
        )
        records = docs.select(
            F.sha2(_normalised_text(), 256).alias("text_sha256"),
            _dedup_priority(docs).alias("claim"),
        ).withColumn("digest", F.substring("text_sha256", 1, self._digest_length))
        timestamped = records.withColumn("batch_time", F.current_timestamp())
        digest_state = timestamped.groupBy("digest").agg(
            F.min("claim").alias("keeper"),
            F.count("*").alias("group_size"),
            F.min(F.struct("batch_time", "claim.locator"))["locator"].alias("witness"),
        )
        updates = records.unionByName(digest_state, allowMissingColumns=True)
        return updates.writeStream.outputMode("update").foreachBatch(self._settle)

    def result(self) -> DataFrame:
        """Return one row per input row processed so far, including dropped duplicates.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``locator``. Exactly one row per group is kept, even if several rows share an id.
        """
        records = self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(self.path)
        latest_state = records.groupBy("digest").agg(
            F.max_by("keeper", "group_size").alias("keeper"),
            F.max("group_size").alias("group_size"),
            F.lit("").alias("variant"),
        )
        colliding_digests = (
            records.where(F.col("variant") != "").select("digest").distinct()
        )
        collision_groups = (
            skew_safe_join(records, colliding_digests, ["digest"], "semi")
            .groupBy("digest", "variant")
            .agg(F.min("claim").alias("keeper"), F.count("*").alias("group_size"))
        )
        groups = latest_state.join(colliding_digests, "digest", "anti").unionByName(
            collision_groups
        )
        members = records.drop("keeper", "group_size")
        return skew_safe_join(members, groups, ["digest", "variant"]).select(
            "claim.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim.locator") == F.col("keeper.locator")).alias("kept"),
            "text_sha256",
            "claim.locator",
        )

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's records with their state. A replay overwrites the same folder."""
        with scratch_tables(batch_df.sparkSession, "exact-dedup") as store:
            batch_df = store(batch_df)
            is_state_row = F.isnotnull("group_size")
            records = batch_df.where(~is_state_row).select(
                "digest", "text_sha256", "claim"
            )
            digest_state = batch_df.where(is_state_row).select(
                "digest", "keeper", "group_size", "witness"
            )
            records = store(
                records.join(digest_state, "digest").select("*", "claim.locator")
            )
            digest_matches = records.where(F.col("locator") != F.col("witness"))
            collisions = store(
                self._collisions(digest_matches.select("locator", "witness"), store)
            )
            verified = records.join(collisions, "locator", "left").fillna(
                "", ["variant"]
            )
            verified.drop("locator", "witness").write.parquet(
                f"{self.path}/batch={batch_id}", mode="overwrite"
            )

    def _collisions(self, digest_matches: DataFrame, store: Store) -> DataFrame:
        """Return the rows whose normalised text differs from the first one seen for their digest.

        ``witness`` locates that first text. The differing text is returned in ``variant``.
        """
        locator_col = F.explode(F.array("locator", "witness")).alias("locator")
        locators = store(digest_matches.select(locator_col).distinct())
        docs = digest_matches.sparkSession.read.schema(_INPUT_SCHEMA).parquet(
            self._source
        )
        files = locators.select("locator.file").distinct().take(MAX_LISTED_FILES + 1)
        if len(files) <= MAX_LISTED_FILES:
            docs = docs.where(
                F.col("_metadata.file_path").isin([row.file for row in files])
            )
        fetched = _join_on_locator(
            docs.select(_row_locator(docs), "text"), locators, "semi"
        )
        contents = store(fetched.select("locator", _normalised_text().alias("content")))
        return (
            digest_matches.join(contents, "locator")
            .join(contents.toDF("witness", "expected"), "witness")
            .where(F.col("content") != F.col("expected"))
            .select("locator", F.concat(F.lit(" "), "content").alias("variant"))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame with ``doc_id`` and ``text``, preserving all its columns.

    The rows are first staged in the shared folder, which gives them locators and feeds the stream.
    """
    spark = docs.sparkSession
    source = new_work_folder_path(spark, "exact-dedup-input")
    docs.write.parquet(source, compression="zstd")
    with scratch_folder(spark, "exact-dedup-state") as folder:
        groups = ExactDeduplicator(source, ResultFolder(spark, folder)).catch_up()
        duplicates = materialize(
            groups.where(~F.col("kept")).select("locator"), "exact-copies"
        )
    staged = spark.read.schema(docs.schema).parquet(source)
    rows = staged.select(F.struct("*").alias("row"), _row_locator(staged))
    return _join_on_locator(rows, duplicates, "anti").select("row.*")


def _join_on_locator(df: DataFrame, locators: DataFrame, how: str) -> DataFrame:
    # Force a sort-merge join: file names compress so well that Spark would underestimate the size
    # of the locator table and broadcast it.
    return df.join(locators.hint("merge"), "locator", how)


def _normalised_text() -> Column:
    # Plain replacements are several times faster than a regular expression.
    text = F.coalesce("text", F.lit(""))
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")


def _dedup_priority(docs: DataFrame) -> Column:
    """Build the sort key for duplicates; the row with the smallest key in each group is kept."""
    negated_length = -F.length(F.coalesce("text", F.lit("")))
    is_id_null = F.isnull("doc_id").alias("is_nameless")
    return F.struct(
        negated_length.alias("shortness"), is_id_null, "doc_id", _row_locator(docs)
    )
