"""Train and save a goal model for each team, and run batch inference on new frames."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.labels import predicted_label
from framelens.models.saved import ModelSet
from framelens.models.structures import LOGISTIC
from framelens.plans.features import select_features
from framelens.plans.settings import DEFAULTS, StudySettings
from framelens.plans.training import fit_on_full_dataset
from framelens.runtime import run_parallel
from framelens.sources.results import ResultFolder
from framelens.telemetry import LABEL_A, LABEL_B

_LABEL_BY_TEAM = {"a": LABEL_A, "b": LABEL_B}


def train_team_models(
    frames: DataFrame, model_folder: ResultFolder, settings: StudySettings = DEFAULTS
) -> None:
    """Fit and save a logistic model per team, each with its own imputation medians and scaling."""

    def train(team: str) -> None:
        fitted = fit_on_full_dataset(
            frames, LOGISTIC, replace(settings, label=_LABEL_BY_TEAM[team])
        )
        fitted.save(model_folder.subfolder(f"team_{team}"))

    run_parallel(model_folder.spark, [partial(train, team) for team in _LABEL_BY_TEAM])


def forecast_goals(feed: DataFrame, model_folder: ResultFolder) -> DataFrame:
    """Return both teams' score and prediction per distinct feed frame, using the saved models."""
    features = select_features(feed, keep=["frame_id", "match_id"])

    def score_team(team: str) -> DataFrame:
        model_set = ModelSet.load(
            model_folder.spark, model_folder.path_of(f"team_{team}"), [LOGISTIC]
        )
        score = F.col("score").alias(f"score_{team}")
        return model_set.score(features).select("frame_id", "match_id", score)

    # One aggregation over narrow rows combines the teams' scores and deduplicates redeliveries.
    return (
        score_team("a")
        .unionByName(score_team("b"), allowMissingColumns=True)
        .groupBy("frame_id", "match_id")
        .agg(F.max("score_a").alias("score_a"), F.max("score_b").alias("score_b"))
        .withColumns(
            {f"prediction_{t}": predicted_label(f"score_{t}") for t in _LABEL_BY_TEAM}
        )
    )
