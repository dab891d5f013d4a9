"""A table of every frame's features and current labels, updated by daily incremental upserts.

Each row has two independently merged column groups: the frame, where the feed overrides the
archive, and its labels, where the highest verdict revision overrides the archive. Each group stores
its precedence, so merges are idempotent and order-independent, and a verdict that arrives before
its frame is stored as a partial row. A daily merge scales with that day's rows, not the table size.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.plans.features import DERIVED_FEATURES, engineer_features
from framelens.runtime import collect_at_most, scratch_folder
from framelens.sources.merge_table import MergeTable
from framelens.sources.results import ResultFolder
from framelens.telemetry import BOTH_LABELS, FRAME_KEY

MAX_DAYS = 100_000
SECONDS_PER_DAY = 86_400

# Merge precedence: the feed overrides archived frames, and any verdict overrides archived labels.
_ARCHIVED, _FED = 0, 1
_NO_VERDICT_REVISION = -(2**32)

_FRAME_COLUMNS = ("match_id", *DERIVED_FEATURES)
_SCHEMA = ", ".join(
    [
        "frame_id bigint, source int, match_id bigint",
        *(f"{name} double" for name in DERIVED_FEATURES),
        "revision bigint",
        *(f"{name} int" for name in BOTH_LABELS),
    ]
)


class FeatureTable:
    """The feature table at ``path``. Steps are safe to retry; completed ones are skipped."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _SCHEMA, FRAME_KEY, _merge_rows_by_frame)

    def start_from(self, archive: DataFrame) -> None:
        """Bootstrap the table from the archived frames and their labels."""
        rows = engineer_features(archive, ["frame_id", "match_id", *BOTH_LABELS])
        precedence = {
            "source": F.lit(_ARCHIVED),
            "revision": F.lit(_NO_VERDICT_REVISION),
        }
        self._table.upsert(rows.withColumns(precedence), "archive")

    def merge(self, frames: DataFrame, verdicts: DataFrame, tag: str) -> None:
        """Upsert a batch of feed frames and verdicts, unless its ``tag`` is already committed."""
        self._table.upsert(
            _merge_rows_by_frame(_build_partial_rows(frames, verdicts)), tag
        )

    def catch_up(self, frame_feed: DataFrame, outcome_feed: DataFrame) -> None:
        """Upsert the feeds in daily batches, by the UTC date of ``sent_at``.

        The feeds are scanned once. Each batch is tagged with a digest of its changes, so it is
        skipped only if identical changes are already committed. A day may arrive in multiple parts.
        """
        day = F.floor(F.unix_seconds("sent_at") / SECONDS_PER_DAY)
        changes = _merge_rows_by_frame(
            _build_partial_rows(frame_feed, outcome_feed), day.alias("day")
        )
        with scratch_folder(changes.sparkSession, "daily-changes") as folder:
            staging = ResultFolder(changes.sparkSession, folder)
            changes = staging.write("changes", changes, partition_by=["day"])
            row_digest = F.xxhash64(F.struct("*").cast("string")).cast("decimal(20)")
            digests = changes.groupBy("day").agg(F.sum(row_digest))
            for epoch_day, digest in sorted(
                collect_at_most(digests, MAX_DAYS, "days in the feeds")
            ):
                date = datetime.fromtimestamp(epoch_day * SECONDS_PER_DAY, UTC).date()
                daily_changes = changes.where(F.col("day") == epoch_day).drop("day")
                self._table.upsert(daily_changes, f"{date}_{digest}")
        self._table.compact_if_worthwhile()

    def read(self) -> DataFrame:
        """Return one row per ingested frame. ``revision`` is null for frames without a verdict."""
        frames = self._stored().where(F.isnotnull("source"))
        return frames.select("frame_id", *_FRAME_COLUMNS, "revision", *BOTH_LABELS)

    def waiting_verdicts(self) -> DataFrame:
        """Return the latest verdicts for frames that have not arrived yet."""
        return (
            self._stored()
            .where(F.isnull("source"))
            .select("frame_id", "revision", *BOTH_LABELS)
        )

    def _stored(self) -> DataFrame:
        revision = F.nullif("revision", F.lit(_NO_VERDICT_REVISION)).cast("int")
        return self._table.read().withColumn("revision", revision)


def _build_partial_rows(frames: DataFrame, verdicts: DataFrame) -> DataFrame:
    features = engineer_features(frames, ["frame_id", "sent_at", "match_id"])
    labels = verdicts.select(
        "frame_id", "sent_at", F.col("revision").cast("bigint"), *BOTH_LABELS
    )
    return features.withColumn("source", F.lit(_FED)).unionByName(
        labels, allowMissingColumns=True
    )


def _merge_rows_by_frame(rows: DataFrame, *and_per: Column) -> DataFrame:
    return rows.groupBy("frame_id", *and_per).agg(
        F.max("source").alias("source"),
        *(F.max_by(name, "source").alias(name) for name in _FRAME_COLUMNS),
        F.max("revision").alias("revision"),
        *(F.max_by(name, "revision").alias(name) for name in BOTH_LABELS),
    )
