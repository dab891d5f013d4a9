"""Streaming sources for new frames and the verdicts that label them."""

from pyspark.sql import DataFrame, SparkSession

from framelens.sources.tables import stream_table
from framelens.streaming.task_functions import drop_nearby_copies
from framelens.telemetry import LABEL_A, LABEL_B, MEASUREMENTS

FRAME_FEED_SCHEMA = (
    "frame_id bigint, match_id bigint, recorded_at timestamp, sent_at timestamp, "
    + ", ".join(f"{name} double" for name in MEASUREMENTS)
)
OUTCOME_FEED_SCHEMA = (
    f"frame_id bigint, revision int, sent_at timestamp, {LABEL_A} int, {LABEL_B} int"
)


def read_frame_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``frame_feed`` table as a stream."""
    return stream_table(spark, folder, "frame_feed", FRAME_FEED_SCHEMA)


def read_verdict_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``outcome_feed`` table as a stream."""
    return stream_table(spark, folder, "outcome_feed", OUTCOME_FEED_SCHEMA)


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``frame_id``, keeping only the ids in state.

    Spark does no partial aggregation before streaming deduplication, so each Arrow batch is
    deduplicated first. Otherwise a frame that is resent in a loop would skew one task.
    """
    return frames.mapInArrow(drop_nearby_copies, frames.schema).dropDuplicates(
        ["frame_id"]
    )
