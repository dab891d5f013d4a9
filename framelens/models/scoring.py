"""Shuffle-free batch and streaming scoring for decision trees and logistic models.

Each row selects its model by index in a ``model_no`` column. Model parameters are embedded as array
literals and indexed per row, so the generated code stays small enough for the JVM to compile
regardless of the number of models and nodes.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import array_literal
from framelens.functions.labels import predicted_label
from framelens.models.scoring_tasks import Scorer, logistic_scores, tree_scores
from framelens.models.structures import ROOT, LogisticModel, Model, Tree
from framelens.operators.projection import compute_once


def score_by_model_index(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score each row with the model at index ``model_no``.

    Adds ``score`` (the probability of label 1), ``prediction``, and a tree's ``leaf`` or a logistic
    model's ``margin``.
    """
    df = _with_leaf(df, [m if isinstance(m, Tree) else None for m in models])
    df = _with_margin(df, [m if isinstance(m, LogisticModel) else None for m in models])
    margin = F.col("margin")
    output_cols = {
        "score": F.coalesce("leaf_score", 1 / (1 + F.exp(-margin))),
        "prediction": F.coalesce(
            predicted_label("leaf_score"), (margin > 0).cast("int")
        ),
    }
    return df.withColumns(output_cols).drop("leaf_score")


def score_with_all_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score each row with every model, returning one row per input row and model.

    The result has the columns of ``score_by_model_index`` plus ``model`` and ``kind``.
    """
    exploded_df = df.withColumn(
        "model_no", F.explode(array_literal(range(len(models)), "int"))
    )
    return with_model_names(
        score_by_model_index(exploded_df, list(models.values())), models
    )


def with_model_names(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add the name (``model``) and ``kind`` of the model at index ``model_no``."""
    names = array_literal(models, "string")
    kinds = array_literal([model.KIND for model in models.values()], "string")
    return df.withColumns(
        {"model": names[F.col("model_no")], "kind": kinds[F.col("model_no")]}
    )


def make_batch_scorers(
    models: Sequence[Model], features: Sequence[str]
) -> list[Scorer]:
    """Build an executor-side scoring function per model, taking one NumPy array per feature."""
    centres = _feature_centres([m for m in models if isinstance(m, LogisticModel)])

    def make_scorer(model: Model) -> Scorer:
        if isinstance(model, Tree):
            splits = {
                n: (features.index(s.feature), s.threshold)
                for n, s in model.splits.items()
            }
            return partial(
                tree_scores, splits, {leaf: model.score(leaf) for leaf in model.leaves}
            )
        base_margin, *slopes = model.margin_around(centres)
        terms = zip(map(features.index, centres), centres.values(), slopes, strict=True)
        return partial(logistic_scores, float(base_margin), list(terms))

    return [make_scorer(model) for model in models]


def _feature_centres(models: Sequence[LogisticModel | None]) -> dict[str, float]:
    return {
        name: m.scales[name].centre
        for m in models
        if m
        for name in sorted(m.coefficients)
    }


def _with_leaf(df: DataFrame, trees: Sequence[Tree | None]) -> DataFrame:
    """Add each row's ``leaf`` and ``leaf_score``, which are null if the row's model is None."""
    # Flatten the trees into array slots, roots first. Siblings are adjacent; leaves self-loop.
    slots = [(tree, ROOT) for tree in trees]
    features = sorted({name for tree in trees if tree for name in tree.features})
    feature_indices = []
    thresholds = []
    left_slots = []
    for slot, (tree, node) in enumerate(slots):
        split = tree and tree.splits.get(node)
        feature_indices.append(features.index(split.feature) if split else 0)
        thresholds.append(split.threshold if split else math.inf)
        left_slots.append(len(slots) if split else slot)
        if split:
            slots += [(tree, 2 * node), (tree, 2 * node + 1)]

    def lookup(values: Iterable, element_type: str) -> Column:
        return array_literal(values, element_type)[F.col("_slot")]

    goes_right = F.col("_values")[lookup(feature_indices, "int")] > lookup(
        thresholds, "double"
    )
    next_slot = lookup(left_slots, "int") + goes_right.cast("int")
    df = df.withColumns({"_values": F.array(*features), "_slot": F.col("model_no")})
    for _ in range(max((tree.depth for tree in trees if tree), default=0)):
        df = compute_once(df, "_slot", next_slot)

    leaf = lookup([tree and node for tree, node in slots], "bigint")
    score = lookup([tree and tree.score(node) for tree, node in slots], "double")
    return df.withColumns({"leaf": leaf, "leaf_score": score}).drop("_values", "_slot")


def _with_margin(df: DataFrame, models: Sequence[LogisticModel | None]) -> DataFrame:
    """Add each row's log-odds ``margin``, which is null if the row's model is None."""
    centres = _feature_centres(models)
    params = array_literal(
        [m and m.margin_around(centres) for m in models], "array<double>"
    )
    offsets = [F.col(name) - centre for name, centre in centres.items()]
    terms = [F.get("_line", i) * offset for i, offset in enumerate(offsets, start=1)]
    return (
        df.withColumn("_line", params[F.col("model_no")])
        .transform(compute_once, "margin", sum(terms, start=F.get("_line", 0)))
        .drop("_line")
    )
