"""Queries for sampling, train/test splits, fold assignment and weighting of labelled frames."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelens.functions.labels import count_positives, is_binary, positive_pct
from framelens.operators import classes, sampling
from framelens.operators.binning import equal_width_bins, fit_bins
from framelens.operators.hexagons import hexbin_counts
from framelens.operators.reshape import with_empty_groups
from framelens.operators.sampling import StratifiedSampler
from framelens.plans.features import select_labelled_features, select_features
from framelens.plans.profiles import DISTANCE_BINS, FIELD_POSITION, HEX_GRID_SIZE
from framelens.plans.settings import DEFAULTS
from framelens.sources.results import ResultFolder
from framelens.sources.tables import read_table
from framelens.telemetry import FRAME_KEY, LABEL_A

# Working sample size as a percentage of labelled frames, capped at MAX_SAMPLE_SIZE.
SAMPLE_PCT = 7
MAX_SAMPLE_SIZE = 150_000

# Maximum frames per class when comparing the two outcomes.
CLASS_CAPS = {0: 10_000, 1: 5_000}


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an exact-size stratified sample that preserves the class ratio.

    Samples 7% of the frames labelled for team A, capped at 150,000.
    """
    sample, _ = _draw_working_sample(_labels(spark, data_dir))
    return sample


def capped_class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ball positions with a cap on the number of frames per class.

    Takes 10,000 non-scoring and 5,000 scoring frames, enough to compare the minority and majority
    classes. A class below its cap is included in full.
    """
    positions = select_labelled_features(
        read_table(spark, data_dir, "frames"), FIELD_POSITION, FRAME_KEY
    )
    return sampling.capped_class_sample(
        positions, FRAME_KEY, "label", CLASS_CAPS, DEFAULTS.seed
    )


def capped_ball_position_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ball position hexbins for the capped sample, normalised for a shared colour scale.

    Both outcomes use the same grid. ``share`` is the fraction of an outcome's frames in each cell.
    """
    sample = capped_class_sample(spark, data_dir)
    cells = hexbin_counts(
        sample, *FIELD_POSITION, HEX_GRID_SIZE, ["label"], shared_grid=True
    )
    return cells.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("label"))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled frame to train or test using an exact-size stratified split.

    The test set is 20% of frames, rounded up. The split is determined by the seed and frame IDs.
    """
    labels = _labels(spark, data_dir)
    return sampling.stratified_split(
        labels, FRAME_KEY, "label", DEFAULTS.test_share, DEFAULTS.seed
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled frames to five shuffled, stratified folds for reuse across models.

    Fold sizes differ by at most one, overall and per class. Folds are independent of the split.
    """
    labels = _labels(spark, data_dir)
    return sampling.stratified_folds(
        labels, FRAME_KEY, "label", DEFAULTS.folds, DEFAULTS.seed
    )


def split_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test sets with all columns and report their class counts.

    Returns one row per split, computed from the written output.
    """
    frames = read_table(spark, data_dir, "frames").where(is_binary(LABEL_A))
    split_df = sampling.stratified_split(
        frames, FRAME_KEY, LABEL_A, DEFAULTS.test_share, DEFAULTS.seed
    )
    output = ResultFolder.at(spark, output_dir, "split")
    stored_df = output.write("frames", split_df, partition_by=["split"])
    return classes.class_balance(stored_df, LABEL_A, by=["split"])


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled frame so that both classes have the same total weight.

    Without weights, a model would do best by never predicting a goal. They sum to the frame count.
    """
    return classes.with_balanced_weights(_labels(spark, data_dir), "label")


def sampled_rate_by_goal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate team A's scoring rate by goal distance from the working sample.

    The 25 bins are fitted on the full archive and empty bins are included, so the result can be
    compared with ``scoring_rate_by_goal_distance`` to measure sampling error.
    """
    frames = read_table(spark, data_dir, "frames")
    distance_col = "dist_to_goal_a"
    bins = fit_bins(
        select_features(frames, [distance_col]), {distance_col: DISTANCE_BINS}
    )
    sample, sample_size = _draw_working_sample(
        select_labelled_features(frames, [distance_col], FRAME_KEY)
    )
    all_bins = [(i,) for i in range(DISTANCE_BINS)]
    return (
        equal_width_bins(
            sample.where(F.isnotnull(distance_col)), bins, {"bin": distance_col}
        )
        .groupBy("bin")
        .agg(
            F.count("*").alias("n"),
            count_positives().alias("n_pos"),
            positive_pct().alias("rate_pct"),
        )
        .transform(with_empty_groups, ["bin"], all_bins, counts=["n", "n_pos"])
        .select(
            "bin",
            F.lit(sample_size).cast("bigint").alias("n_sample"),
            "n",
            "n_pos",
            "rate_pct",
        )
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_features(
        read_table(spark, data_dir, "frames"), [], FRAME_KEY
    )


def _draw_working_sample(df: DataFrame) -> tuple[DataFrame, int]:
    sampler = StratifiedSampler.of(df, FRAME_KEY, "label", DEFAULTS.seed)
    sample_size = min(MAX_SAMPLE_SIZE, (SAMPLE_PCT * sampler.size + 99) // 100)
    return sampler.rows.where(sampler.sample(sample_size)), sample_size
