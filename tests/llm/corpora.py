"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.runtime import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "row",
    "size",
    "slice",
    "origin",
    "copies",
    "digest",
    "locator",
    "class_id",
    "count",
]


def documents(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` from pairs, or from texts numbered from 0."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_local_df(spark, pairs, "doc_id bigint, text string").repartition(
        partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def random_words(seed: int, n_words: int, vocab_size: int = 100_000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
