"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. That output is materialized to shared storage
before the next stage starts, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns an empty output for empty
input. All but the last pass extra columns through unchanged, even when their names collide with
the stage's internal columns.
"""

from pyspark.sql import DataFrame, SparkSession

from framelens.llm.exact_dedup import drop_exact_duplicates
from framelens.llm.near_dedup import drop_near_duplicates
from framelens.llm.queries import (
    SCORE_THRESHOLD,
    pack_documents,
    plan_mix,
    train_toxicity_model,
)
from framelens.runtime import materialize, scratch_tables
from framelens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. Null is treated as empty.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, SCORE_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Null text is treated as
    empty, and fully duplicated rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Texts with no words, including nulls, form a single cluster. Rows that share an id are kept or
    dropped together, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights, preserving document ids.

    Null is treated as a separate source, and null text has zero words. Duplicate rows are counted
    individually and sampled the same number of times.
    """
    return plan_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its ids and position in a packed sequence.

    Null or empty text becomes a single end-of-document token. Duplicate rows and rows with a null
    id each get their own positions.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Intermediate tables, each roughly the size of the corpus, are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
