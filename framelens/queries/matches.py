"""Queries that aggregate frames by match."""

from pyspark.sql import DataFrame, SparkSession

from framelens.plans import matches
from framelens.sources.tables import read_table


def match_outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frame count, class balance, exact median ball speed and mean team boosts per match.

    Reveals whether the archive is skewed towards a few matches, such as an always-open lobby.
    """
    return matches.match_outcome_profile(read_table(spark, data_dir, "frames"))


def approx_match_boost_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each team's mean boost by match and outcome.

    Counts, minima and maxima are exact. Quartiles have a rank error of at most 0.2% per group.
    """
    return matches.approx_match_boost_quartiles(read_table(spark, data_dir, "frames"))
