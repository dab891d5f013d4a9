"""Approximate nearest neighbours by cosine similarity, using beam search on an NN-descent graph.

The graph is initialized from random groups of nodes. Each iteration joins every node's forward and
reverse neighbours, and links those that are closer to each other than to their current neighbours
(Dong, Charikar and Li, 2011). A query keeps a beam of the best nodes seen so far and expands each
node that enters it, until no new node does. The required beam width depends on the data, so a
sample of probe queries is compared with every node by brute force, and all beams are widened until
the probes reach the target recall.

The graph, vectors and beams are all tables in shared storage. Only entry points and probes are
broadcast, each task processes one bounded block, and a vector is sent once per block that needs it.
Identical vectors are deduplicated into one node, and hubs keep only their nearest incoming edges.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelens.functions.columns import array_literal
from framelens.llm import graph_tasks
from framelens.operators.lookup import skew_safe_join
from framelens.runtime import Store, create_local_df, materialize, scratch_tables

BLOCK_BYTES = 32 * 2**20
BLOCKS_PER_CORE = 2
ENTRY_POINTS = 8
RANDOM_GROUPINGS = 8
MIN_GROUPS = 4
MIN_DEGREE = 32
MIN_BEAM_WIDTH = 192

# NN-descent stops when at most this fraction of the edges changes in an iteration.
CONVERGENCE_THRESHOLD = 0.02

# The recall that the probe queries must reach. At this sample size, recall over all queries is
# within about 0.02 of the probes' recall.
TARGET_RECALL = 0.95
N_PROBES = 400


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index over a table of ``vec_id`` and ``embedding``.

    Indexed rows and queries are ignored if their id is null, or if their vector is null, all zeros,
    has a non-finite value or differs from the most common dimension. Rows that share an id are
    deduplicated by keeping the smallest vector.
    """

    rows: DataFrame
    nodes: DataFrame
    n_nodes: int
    dimension: int
    degree: int
    seed: int

    @classmethod
    def build(
        cls, vectors: DataFrame, degree: int | None = None, seed: int = 42
    ) -> Self:
        """Link each distinct vector to about ``degree`` nearest neighbours and as many reverse ones.

        The default degree grows logarithmically with the number of distinct vectors.
        """
        spark = vectors.sparkSession
        dimension = _infer_dimension(vectors)
        with scratch_tables(spark, "nn-descent") as store:
            rows = store(_filter_valid_vectors(vectors, dimension))
            unique_vectors = store(
                rows.groupBy("embedding").agg(F.min("vec_id").alias("node"))
            )
            rows = materialize(rows.join(unique_vectors, "embedding"), "graph-rows")
            nodes = store(unique_vectors.select("node", _quantize_embedding(dimension)))
            n_nodes = nodes.count()
            degree = degree or _default_degree(n_nodes)
            n_blocks = _n_blocks(
                spark, n_nodes * 2 * degree * _bytes_per_code(dimension)
            )

            members = _assign_random_groups(
                nodes, max(MIN_GROUPS, n_nodes // (2 * degree) + 1), seed
            )
            edges = create_local_df(
                spark, [], f"{graph_tasks.EDGES_SCHEMA}, rank int"
            ).limit(0)
            # An edge is only ever replaced by a better one, so the loop converges.
            while True:
                edges = store(_refine_edges(edges, members, nodes, degree, n_blocks))
                members = store(_bidirectional_neighbours(edges, degree))
                if (
                    edges.agg(F.avg(F.col("is_new").cast("int"))).first()[0] or 0
                ) <= CONVERGENCE_THRESHOLD:
                    break

            adjacency = (
                members.groupBy("centre")
                .agg(F.collect_set("node"))
                .toDF("node", "links")
            )
            nodes = materialize(nodes.join(adjacency, "node", "left"), "graph-nodes")
        return cls(rows, nodes, n_nodes, dimension, degree, seed)

    def search(
        self, queries: DataFrame, k: int, beam_width: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries also need ``vec_id`` and ``embedding``. An indexed row with the query's id is used as
        an extra entry point and excluded from the results. Scores are exact cosine similarities,
        with ties broken by the smaller id. The beam width starts at ``beam_width``, which by default
        grows with the graph, and doubles until the probe queries reach ``TARGET_RECALL``.
        """
        width = max(beam_width or max(MIN_BEAM_WIDTH, math.isqrt(self.n_nodes)), k + 1)
        with scratch_tables(queries.sparkSession, "graph-search") as store:
            queries = store(
                _filter_valid_vectors(queries, self.dimension).toDF(
                    "query_id", "embedding"
                )
            )
            initial_beams = store(self._start(queries))
            ground_truth = store(self._true_neighbours_of_probes(initial_beams, k))
            beams = self._settled(initial_beams.drop("own"), width, store)
            while _compute_recall(beams, ground_truth) < TARGET_RECALL:
                # Extra entry points cover unreachable parts of the graph, and eventually every node.
                width *= 2
                reseeded = beams.withColumn(
                    "next", F.array_union("beam", self._entry_points(width))
                )
                beams = self._settled(store(reseeded), width, store)
                if width >= self.n_nodes:
                    break
            candidates = beams.select(
                "query_id", F.explode(F.slice("beam", 1, 4 * k)).alias("node")
            )
            return materialize(self._ranked(candidates, queries, k), "neighbours")

    def _entry_points(self, n: int) -> Column:
        sample = (
            self.nodes.select("node")
            .orderBy(F.xxhash64(F.lit(self.seed), "node"))
            .take(n)
        )
        return array_literal([row.node for row in sample], "bigint")

    def _start(self, queries: DataFrame) -> DataFrame:
        query_nodes = self.rows.select(F.col("vec_id").alias("query_id"), "node")
        entry_points = F.array_append(self._entry_points(ENTRY_POINTS), F.col("node"))
        return queries.join(query_nodes, "query_id", "left").select(
            "query_id",
            _quantize_embedding(self.dimension),
            F.array().cast("array<bigint>").alias("beam"),
            F.array().cast("array<double>").alias("scores"),
            F.array_compact(entry_points).alias("next"),
            F.col("node").alias("own"),
        )

    def _true_neighbours_of_probes(self, initial_beams: DataFrame, k: int) -> DataFrame:
        """Return each probe's brute-force top ``k``, excluding its own node, which is always found."""
        sample_key = F.xxhash64(F.lit(self.seed), F.lit("probe"), "query_id")
        probes = (
            initial_beams.select("query_id", "code", "own")
            .orderBy(sample_key)
            .limit(N_PROBES)
            .toArrow()
        )
        nearest = self.nodes.select("node", "code").mapInArrow(
            lambda batches: graph_tasks.scan_nearest(batches, probes, k),
            graph_tasks.NEAREST_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
        )
        return (
            nearest.withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .select("query_id", "node")
        )

    def _settled(self, beams: DataFrame, width: int, store: Store) -> DataFrame:
        """Run beam search to convergence, when no new node enters any beam."""
        iterations = [beams]
        is_active = F.size("next") > 0
        while True:
            active_beams = iterations[-1].where(is_active)
            n_active, n_frontier = active_beams.agg(
                F.count("*"), F.sum(F.size("next"))
            ).first()
            if not n_active:
                return reduce(DataFrame.union, iterations).where(~is_active)
            iterations.append(
                store(self._advance(active_beams, n_active, n_frontier, width))
            )

    def _advance(
        self, beams: DataFrame, n_beams: int, n_frontier: int, width: int
    ) -> DataFrame:
        """Run one search step, using each beam's frontier nodes and their neighbours as candidates."""
        # Each edge may add a quantized vector to its block, unless all of them fit in one block anyway.
        code_bytes = _bytes_per_code(self.dimension)
        edge_bytes = code_bytes if self.n_nodes * code_bytes > BLOCK_BYTES else 8
        n_bytes = n_frontier * 2 * self.degree * edge_bytes + n_beams * width * 16
        block = _block_id("query_id", _n_blocks(beams.sparkSession, n_bytes))
        candidates = F.array_append(
            F.coalesce("links", F.array()), F.col("node")
        ).alias("links")
        expansions = (
            beams.select("query_id", F.explode("next").alias("node"))
            .join(self.nodes.select("node", "links"), "node")
            .select(block, "query_id", candidates)
        )
        block_nodes = expansions.select(
            "block", F.explode("links").alias("node")
        ).distinct()
        codes = block_nodes.join(self.nodes.select("node", "code"), "node")
        current_beams = beams.select(
            "*", block, F.array().cast("array<bigint>").alias("links")
        )
        rows = current_beams.drop("next").unionByName(
            expansions, allowMissingColumns=True
        )
        return _cogroup_by_block(rows, codes).applyInArrow(
            lambda left, right: graph_tasks.advance_beams(left, right, width),
            graph_tasks.BEAMS_SCHEMA,
        )

    def _ranked(
        self, candidate_nodes: DataFrame, queries: DataFrame, k: int
    ) -> DataFrame:
        """Map candidate nodes back to rows and rerank them by exact cosine similarity."""
        # Identical vectors tie, so only the first k, excluding the query's own row, can be results.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("node").orderBy("vec_id")
        )
        candidate_rows = self.rows.withColumn("copy", duplicate_rank).where(
            F.col("copy") <= k + 1
        )
        norms = F.sqrt(_dot_product("query", "query")) * F.sqrt(
            _dot_product("embedding", "embedding")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            skew_safe_join(candidate_nodes, candidate_rows, ["node"])
            .where(F.col("vec_id") != F.col("query_id"))
            .join(queries.toDF("query_id", "query"), "query_id")
            .withColumn(
                "score", F.try_divide(_dot_product("query", "embedding"), norms)
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )


def _default_degree(n_nodes: int) -> int:
    """Return ``MIN_DEGREE`` plus eight for each doubling of the node count, starting at 2**16."""
    return MIN_DEGREE + 8 * max(0, n_nodes.bit_length() - 16)


def _compute_recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found in their query's beam, or 1 if there are none."""
    is_found = F.array_contains("beam", F.col("node")).cast("int")
    return (
        ground_truth.join(beams, "query_id")
        .agg(F.coalesce(F.avg(is_found), F.lit(1.0)))
        .first()[0]
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)


def _infer_dimension(vectors: DataFrame) -> int:
    length_counts = (
        vectors.where(_is_valid_vector())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else 1


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_rows = vectors.where(_is_valid_vector() & (F.size("embedding") == dimension))
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    return valid_rows.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _quantize_embedding(dimension: int) -> Column:
    @F.arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        return graph_tasks.encode(vectors, dimension)

    return quantize("embedding").alias("code")


def _dot_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _bytes_per_code(dimension: int) -> int:
    """Estimate the task memory for one quantized vector, including its id and other overhead."""
    return 2 * dimension + 64


def _n_blocks(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of blocks needed to hold ``n_bytes`` and keep every core busy."""
    return max(
        BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism,
        1 + n_bytes // BLOCK_BYTES,
    )


def _block_id(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _cogroup_by_block(rows: DataFrame, codes: DataFrame):
    # Re-alias the columns to avoid ambiguous references, as both sides derive from the same table.
    return rows.groupBy("block").cogroup(codes.toDF(*codes.columns).groupBy("block"))


def _assign_random_groups(nodes: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Hash the nodes into several independent groupings that serve as initial neighbourhoods."""
    group_ids = [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "node"), F.lit(n_groups))
        + i * n_groups
        for i in range(RANDOM_GROUPINGS)
    ]
    group_id = F.explode(F.array(*group_ids)).alias("centre")
    return nodes.select(group_id, "node", F.lit(True).alias("is_new"))


def _bidirectional_neighbours(edges: DataFrame, degree: int) -> DataFrame:
    """Pair each ``centre`` with its forward neighbours and its nearest reverse neighbours."""
    rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("score"), "node")
    )
    incoming = edges.withColumn("rank", rank).where(F.col("rank") <= degree)
    neighbours = edges.select("node", "other", "is_new").union(
        incoming.select("other", "node", "is_new")
    )
    return neighbours.toDF("centre", "node", "is_new")


def _refine_edges(
    edges: DataFrame, members: DataFrame, nodes: DataFrame, degree: int, n_blocks: int
) -> DataFrame:
    """Return each node's top ``degree`` edges among its existing edges and new candidates."""
    min_scores = edges.where(F.col("rank") == degree).select(
        "node", F.col("score").alias("floor")
    )
    members = members.withColumn("block", _block_id("centre", n_blocks))
    block_nodes = members.select("block", "node").distinct()
    codes = skew_safe_join(
        block_nodes,
        nodes.join(min_scores, "node", "left").fillna(-2.0, ["floor"]),
        ["node"],
    )
    candidate_edges = _cogroup_by_block(members, codes).applyInArrow(
        graph_tasks.introduce_neighbours, graph_tasks.EDGES_SCHEMA
    )
    # Duplicate candidates share a dense rank. Spark applies the rank limit per task before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "other")
    )
    return (
        candidate_edges.union(edges.select("node", "other", "score", F.lit(False)))
        .withColumn("rank", rank)
        .where(F.col("rank") <= degree)
        .groupBy("node", "other", "score", "rank")
        .agg(F.min("is_new").alias("is_new"))
    )
