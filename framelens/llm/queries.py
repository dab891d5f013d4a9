"""Queries that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.llm.exact_dedup import ExactDeduplicator
from framelens.llm.mixing import CorpusMix, cyclic_weights
from framelens.llm.near_dedup import cluster_near_duplicates
from framelens.llm.neighbours import NeighbourGraph
from framelens.llm.packing import pack_pieces
from framelens.llm.quality import fit_quality_model
from framelens.llm.substring_dedup import remove_repeated_passages
from framelens.llm.tokens import tokenize_pieces
from framelens.llm.toxicity import ToxicityModel, fit_toxicity_model
from framelens.llm.url_filter import UrlFilter
from framelens.llm.words import WORD_PATTERN
from framelens.runtime import create_local_df
from framelens.sources.results import ResultFolder
from framelens.sources.tables import read_table, table_glob_pattern

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# (remainder, divisor): a document's label is held out if crc32(doc_id) % divisor == remainder.
QUALITY_HOLD_OUT = (0, 5)
TOXICITY_HOLD_OUT = (2, 4)
SCORE_THRESHOLD = 0.3

QUERY_ID_STRIDE = 50
N_NEIGHBOURS = 5

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the remaining words."""
    docs = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    remaining_words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    return docs.withColumn("kept", remaining_words).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and allow/block verdict."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = UrlFilter.build(rules).judge(read_table(spark, data_dir, "pages"))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, _load_training_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    )
    return _score_documents(docs, model.score("text"), QUALITY_HOLD_OUT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _score_documents(
        read_table(spark, data_dir, "documents"), score, TOXICITY_HOLD_OUT
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return NeighbourGraph.build(vectors).search(query_vectors, N_NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's target."""
    return plan_mix(read_table(spark, data_dir, "documents")).account()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    output = ResultFolder.at(spark, None, "exact-duplicates")
    deduplicator = ExactDeduplicator(table_glob_pattern(data_dir, "documents"), output)
    return deduplicator.catch_up().drop("locator")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the hold-out set."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def plan_mix(docs: DataFrame) -> CorpusMix:
    """Plan the training mix for a corpus with production settings."""
    return CorpusMix.plan(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def pack_documents(
    docs: DataFrame, keep_ids: bool = True, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack a corpus into pieces with a token id checksum and, optionally, the ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    payload_cols = ["ids"] if keep_ids else []
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *metadata_cols, *payload_cols
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH).select(
        *metadata_cols, "sequence_id", "offset", *payload_cols
    )


def _is_held_out(hold_out: tuple[int, int]) -> Column:
    remainder, divisor = hold_out
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(hold_out))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _score_documents(
    docs: DataFrame, score: Column, hold_out: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(hold_out).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
