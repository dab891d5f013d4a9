"""Streaming jobs over new frames: features, goal scores and per-minute match aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framelens.models.saved import ModelSet
from framelens.plans.features import engineer_features, select_features
from framelens.sources.merge_table import MergeTable
from framelens.sources.results import ResultFolder
from framelens.streaming.feeds import deduplicate_frames
from framelens.streaming.job import StreamJob

MINUTE_KEY = ("match_id", "minute_start")

# Metrics per match and minute, as output column -> (aggregate function, feature).
MINUTE_AGGREGATES = {
    "mean_ball_speed": (F.avg, "ball_speed"),
    "mean_boost_a": (F.avg, "team_a_avg_boost"),
    "mean_boost_b": (F.avg, "team_b_avg_boost"),
    "min_dist_to_goal_a": (F.min, "dist_to_goal_a"),
    "min_dist_to_goal_b": (F.min, "dist_to_goal_b"),
}


class AppendJob(StreamJob):
    """Appends a stream to a Parquet table, whose commit log guarantees exactly-once writes."""

    def __init__(self, rows: DataFrame, output: ResultFolder, name: str):
        super().__init__(output, name)
        self._rows = rows

    def writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._rows.schema).parquet(self.path)


def frame_features(frames: DataFrame, output: ResultFolder) -> StreamJob:
    """Build a job that writes the nine derived features of each incoming frame."""
    features = engineer_features(frames, ["frame_id", "match_id", "recorded_at"])
    return AppendJob(deduplicate_frames(features), output, "frame_features")


def goal_scores(frames: DataFrame, models: ModelSet, output: ResultFolder) -> StreamJob:
    """Build a job that writes every model's score and prediction for each incoming frame."""
    features = deduplicate_frames(
        select_features(frames, keep=["frame_id", "match_id"])
    )
    scores = models.score(features).select(
        "model", "kind", "frame_id", "match_id", "score", "prediction"
    )
    return AppendJob(scores, output, "goal_scores")


class MatchMinutesJob(StreamJob):
    """Aggregates ball speed, boost and distance to goal per match and UTC minute.

    Late frames update the minute in which they were recorded.
    """

    def __init__(self, frames: DataFrame, output: ResultFolder):
        super().__init__(output, "match_minutes")
        features = select_features(
            frames.where(F.isnotnull("match_id") & F.isnotnull("recorded_at")),
            [feature for _, feature in MINUTE_AGGREGATES.values()],
            keep=["frame_id", "match_id", "recorded_at"],
        )
        agg_exprs = [
            agg(feature).alias(name)
            for name, (agg, feature) in MINUTE_AGGREGATES.items()
        ]
        minute_start = F.col("window.start").alias("minute_start")
        self._minutes = (
            deduplicate_frames(features)
            .groupBy("match_id", F.window("recorded_at", "1 minute"))
            .agg(F.count("*").alias("n_frames"), *agg_exprs)
            .select("match_id", minute_start, "n_frames", *MINUTE_AGGREGATES)
        )
        schema = self._minutes.schema
        self._table = MergeTable(
            self.spark, self.path, schema, MINUTE_KEY, _latest_minute_versions
        )

    def writer(self) -> DataStreamWriter:
        return self._minutes.writeStream.outputMode("update").foreachBatch(
            self._table.upsert_batch
        )

    def result(self) -> DataFrame:
        return self._table.read()


def _latest_minute_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each match minute by ``n_frames``, which only increases."""
    return versions.groupBy(*MINUTE_KEY).agg(
        F.max("n_frames").alias("n_frames"),
        *(F.max_by(name, "n_frames").alias(name) for name in MINUTE_AGGREGATES),
    )
