"""Decision tree explainability, computed from the node table built by ``saved.node_table``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import array_literal
from framelens.functions.labels import percentage
from framelens.models.saved import NO_SPLIT
from framelens.models.structures import ROOT
from framelens.operators.cumulative import class_count_aggregates
from framelens.operators.ranking import sort_results


def describe_nodes(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Describe the nodes up to ``max_depth``, where the root has depth 0.

    Adds ``parent``, ``depth``, ``row_pct`` (the unweighted percentage of all rows) and
    ``pos_share`` (the positive fraction under balanced class weights). Leaves have a null
    ``feature`` and ``threshold``.
    """
    node = F.col("node")
    row_count = F.col("n_neg") + F.col("n_pos")
    is_split = F.col("feature") != NO_SPLIT.feature
    neg_weight = _share_of_root("n_neg")
    pos_weight = _share_of_root("n_pos")
    return nodes.where(node < 2 ** (max_depth + 1)).select(
        "model",
        node,
        F.when(node != ROOT, _parent_id(node)).alias("parent"),
        _node_depth(node).alias("depth"),
        F.when(is_split, F.col("feature")).alias("feature"),
        F.when(is_split, F.col("threshold")).alias("threshold"),
        "n_neg",
        "n_pos",
        percentage(row_count, _root_count(row_count)).alias("row_pct"),
        (pos_weight / (pos_weight + neg_weight)).alias("pos_share"),
    )


def feature_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's share of a tree's total decrease in class-balanced Gini impurity.

    Returns ``model``, ``feature``, ``n_splits``, ``importance`` and ``rank``, including rows for
    unused ``features``.
    """
    all_features = F.explode(array_literal(features, "string")).alias("feature")
    placeholders = nodes.where(F.col("node") == ROOT).select("model", all_features)
    share = F.try_divide(
        "decrease", F.sum("decrease").over(Window.partitionBy("model"))
    )
    importances = (
        _impurity_decreases(nodes)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("model", "feature")
        .agg(
            F.count("decrease").cast("int").alias("n_splits"),
            F.sum("decrease").alias("decrease"),
        )
        .select(
            "model",
            "feature",
            "n_splits",
            F.coalesce(share, F.lit(0.0)).alias("importance"),
        )
    )
    return sort_results(importances, "importance", tie_break="feature", by=["model"])


def compare_node_distributions(nodes: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compare each node's current row and class distribution with its training distribution.

    ``scored_df`` has the ``model``, ``leaf`` and binary ``label`` of each row. Rows are
    pre-aggregated by leaf, so only the counts are rolled up to the leaf's ancestors.
    """
    leaf = F.col("leaf")
    node_counts = (
        scored_df.groupBy("model", leaf)
        .agg(*class_count_aggregates())
        .withColumn("levels_up", F.explode(F.sequence(F.lit(0), _node_depth(leaf))))
        .groupBy("model", F.expr("shiftright(leaf, levels_up)").alias("node"))
        .agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos"))
    )
    row_count = F.col("neg") + F.col("pos")
    saved_row_count = F.col("n_neg") + F.col("n_pos")
    return (
        nodes.join(node_counts, ["model", "node"], "left")
        .fillna(0, ["neg", "pos"])
        .select(
            "model",
            "node",
            F.col("neg").alias("n_neg"),
            F.col("pos").alias("n_pos"),
            percentage(row_count, _root_count(row_count)).alias("row_pct"),
            percentage("pos", row_count).alias("pos_pct"),
            percentage(saved_row_count, _root_count(saved_row_count)).alias(
                "saved_row_pct"
            ),
            percentage("n_pos", saved_row_count).alias("saved_pos_pct"),
        )
    )


def _impurity_decreases(nodes: DataFrame) -> DataFrame:
    """Return each split's ``model``, ``feature`` and ``decrease`` in weighted Gini impurity.

    The parent-minus-children difference is rearranged to avoid floating-point cancellation. It is
    never negative, and is exactly 0 for a split that leaves the class distribution unchanged.
    """
    neg = F.col("n_neg").cast("double")
    pos = F.col("n_pos").cast("double")
    left_children = nodes.where(F.col("node") % 2 == 0).select(
        "model",
        _parent_id(F.col("node")).alias("node"),
        neg.alias("left_neg"),
        pos.alias("left_pos"),
    )
    left_neg = F.col("left_neg")
    left_pos = F.col("left_pos")
    all_neg = F.col("all_neg")
    all_pos = F.col("all_pos")
    weight = pos / all_pos + neg / all_neg
    left_weight = left_pos / all_pos + left_neg / all_neg
    contrast = (left_pos * neg - left_neg * pos) / all_pos / all_neg
    decrease = F.pow(contrast, 2) / (weight * left_weight * (weight - left_weight))
    return (
        nodes.withColumns({"all_neg": _root_count(neg), "all_pos": _root_count(pos)})
        .join(left_children, ["model", "node"])
        .select("model", "feature", decrease.alias("decrease"))
    )


def _parent_id(node: Column) -> Column:
    return F.shiftright(node, 1)


def _node_depth(node: Column) -> Column:
    return F.length(F.bin(node)) - 1


def _root_count(count: Column) -> Column:
    """Return ``count`` at the root node, which is always its maximum within the tree."""
    return F.max(count).over(Window.partitionBy("model"))


def _share_of_root(count_col: str) -> Column:
    return F.col(count_col) / F.greatest(_root_count(F.col(count_col)), F.lit(1))
