"""Incrementally maintained counts over new, duplicate and corrected verdicts.

A correction must retract the earlier verdict's contribution, which Spark's streaming aggregations
do not support. Each frame's current facts are therefore stored in a table. Every batch is reduced
to its latest revisions and compared with the stored facts of the same frames to produce signed
count deltas. This runs entirely in the JVM, and its cost does not depend on how the ids are spaced.
"""

from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from framelens.functions.columns import array_literal
from framelens.models.saved import ModelSet
from framelens.operators.classes import class_distribution_from_counts
from framelens.operators.metrics import CONFUSION_CELLS
from framelens.operators.reshape import stack_columns
from framelens.plans.features import select_features
from framelens.runtime import cached, create_local_df
from framelens.sources.merge_table import MergeTable
from framelens.sources.results import ResultFolder
from framelens.streaming.job import StreamJob
from framelens.telemetry import FRAME_KEY, LABEL_A, LABELS

LABEL_TOPIC = 0
COUNT_KEYS = ["topic", "value", "label"]

# Sentinel for a null or missing value, outside the 32-bit range of real values.
UNKNOWN = 2**32

_FACTS_SCHEMA = "frame_id bigint, topic bigint, revision bigint, value bigint"
_COUNTS_SCHEMA = "topic bigint, value bigint, label bigint, n bigint"


class FactCountsJob(StreamJob):
    """Counts the current facts in a stream of ``frame_id``, ``topic``, ``revision`` and ``value``.

    The current fact for a frame and topic is the one with the highest revision. Counts are grouped
    by ``topic``, ``value`` and ``label``, where ``label`` is the frame's current value for topic 0.
    """

    def __init__(self, facts: DataFrame, output: ResultFolder, name: str):
        super().__init__(output, name)
        self._facts = facts.select(
            "frame_id",
            F.col("topic").cast("bigint"),
            F.col("revision").cast("bigint"),
            F.coalesce("value", F.lit(UNKNOWN)).alias("value"),
        )
        facts_path = output.path_of(f"{name}_facts")
        self._stored = MergeTable(
            self.spark, facts_path, _FACTS_SCHEMA, FRAME_KEY, _latest_revisions
        )
        self._counts = MergeTable(
            self.spark, self.path, _COUNTS_SCHEMA, COUNT_KEYS, _sum_count_deltas
        )

    def writer(self) -> DataStreamWriter:
        return self._facts.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        keys = {
            key: F.nullif(key, F.lit(UNKNOWN)).cast("int") for key in ("value", "label")
        }
        return self._counts.read().withColumns(keys)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit counts before facts, so a replay that still needs the deltas sees the old facts.
        with cached(_latest_revisions(batch)) as incoming:
            deltas = compute_count_deltas(self._stored.read_keys(incoming), incoming)
            self._counts.upsert_batch(deltas, batch_id)
            self._stored.upsert_batch(incoming, batch_id)


class ClassDistributionJob(FactCountsJob):
    """Maintains each team's class distribution over the current verdicts."""

    def __init__(self, verdicts: DataFrame, output: ResultFolder):
        facts = stack_columns(verdicts, LABELS.values(), keep=["frame_id", "revision"])
        super().__init__(
            facts.withColumnRenamed("series", "topic"), output, "class_counts"
        )

    def result(self) -> DataFrame:
        per_class = super().result().groupBy(F.col("topic").alias("series"), "value")
        return class_distribution_from_counts(
            per_class.agg(F.sum("n").alias("n")), LABELS
        )


class ConfusionMatricesJob(FactCountsJob):
    """Maintains each model's confusion matrix for incoming frames against current team A verdicts.

    Models may be added or removed between runs. A new model is evaluated only on subsequent frames.
    """

    def __init__(
        self,
        frames: DataFrame,
        verdicts: DataFrame,
        models: ModelSet,
        output: ResultFolder,
    ):
        self._topics = {name: _model_topic_id(name) for name in models.models}
        labels = verdicts.select(
            "frame_id",
            F.lit(LABEL_TOPIC).alias("topic"),
            "revision",
            F.col(LABEL_A).alias("value"),
        )
        predictions = models.score(select_features(frames, keep=["frame_id"])).select(
            "frame_id",
            array_literal(self._topics.values(), "bigint")[F.col("model_no")].alias(
                "topic"
            ),
            F.lit(0).alias("revision"),
            F.col("prediction").alias("value"),
        )
        super().__init__(labels.unionByName(predictions), output, "confusion_counts")

    def result(self) -> DataFrame:
        cells = create_local_df(
            self.spark,
            [
                (*model, *cell)
                for model in self._topics.items()
                for cell in CONFUSION_CELLS.values()
            ],
            "model string, topic bigint, label int, value int",
        )
        matrices = cells.join(super().result(), COUNT_KEYS, "left").fillna(0, ["n"])
        return matrices.select(
            "model", "label", F.col("value").alias("prediction"), "n"
        )


def compute_count_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the signed count deltas from applying ``incoming`` facts to the ``stored`` facts."""
    is_stored = F.col("is_stored")
    facts = stored.withColumn("is_stored", F.lit(True)).unionByName(incoming, True)
    by_topic = facts.repartition(*FRAME_KEY).groupBy(*FRAME_KEY, "topic")
    transitions = by_topic.agg(
        F.max(F.when(is_stored, F.col("value"))).alias("before"),
        F.max_by("value", "revision").alias("after"),
    )

    def build_delta(value_col: str, n: int) -> Column:
        row_label = F.when(F.col("topic") == LABEL_TOPIC, F.col(value_col))
        label = F.coalesce(
            F.max(row_label).over(Window.partitionBy(*FRAME_KEY)), F.lit(UNKNOWN)
        )
        return F.struct(
            F.col(value_col).alias("value"), label.alias("label"), F.lit(n).alias("n")
        )

    deltas = transitions.withColumn(
        "changes", F.array(build_delta("before", -1), build_delta("after", 1))
    )
    return _sum_count_deltas(
        deltas.select("topic", F.inline("changes")).where(F.isnotnull("value"))
    )


def _latest_revisions(facts: DataFrame) -> DataFrame:
    """Return the latest revision of each fact. Duplicates are combined before the shuffle."""
    return facts.groupBy(*FRAME_KEY, "topic").agg(
        F.max("revision").alias("revision"),
        F.max_by("value", "revision").alias("value"),
    )


def _model_topic_id(model_name: str) -> int:
    """Hash the model name to a stable topic id, so stored facts stay valid across runs."""
    return (
        LABEL_TOPIC
        + 1
        + int.from_bytes(blake2b(model_name.encode(), digest_size=7).digest())
    )


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    )
