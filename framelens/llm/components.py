"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.operators.lookup import skew_safe_join
from framelens.runtime import Store


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots do not get a row of their own. The number of iterations grows with the logarithm of the
    component size rather than with its diameter.
    """
    edges = store(_orient_edges(pairs_df, *map(F.col, pairs_df.columns)))
    while not _is_star_forest(edges):
        edges = store(_small_star_step(store(_large_star_step(edges))))
    return edges


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
    return df.where(src != dst).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return _orient_edges(joined, F.col("node"), F.coalesce("lowest", "root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(
        skew_safe_join(edges, _min_neighbours(edges), ["node"]), src, F.col("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    is_unconverged = ((F.max("has_root") == 1) & (F.count("*") > 1)).alias(
        "is_unsettled"
    )
    return endpoints.groupBy("id").agg(is_unconverged).where("is_unsettled").isEmpty()
