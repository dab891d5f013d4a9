"""Test the five pipeline stages, from documents to packed sequences, with injected test cases."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from framelens.runtime import create_local_df, materialize
from framelens.sources.tables import read_table
from tests.llm.corpora import random_words, with_clashing_columns
from tests.support import rows, to_pandas


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean = " ".join(random_words(0, 400))
    toxic = " ".join(random_words(1, 40)) + " you stupid worthless idiot"
    injected = {
        -1: toxic,
        -2: clean,
        -3: clean + " ",
        -4: "A start. " + clean,
        -5: None,
    }
    source_df = read_table(spark, data_dir, "documents")
    injected_df = spark.createDataFrame(injected.items(), "doc_id bigint, text string")
    docs = with_clashing_columns(
        source_df.unionByName(injected_df, allowMissingColumns=True)
    )

    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        id_counts[name] = Counter(doc_id for (doc_id,) in rows(docs.select("doc_id")))
    assert injected.keys() & id_counts["toxicity"] == {-2, -3, -4, -5}
    assert injected.keys() & id_counts["exact_dedup"] == {-3, -4, -5}
    assert injected.keys() & id_counts["near_dedup"] == {-4, -5}
    assert id_counts["source_mix"].keys() < id_counts["near_dedup"].keys()
    assert set(id_counts["source_mix"].values()) == {1, 2}

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    retention_rate = (
        labels.doc_id.isin(id_counts["toxicity"].keys()).groupby(labels.toxic).mean()
    )
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.1

    pieces = to_pandas(corpus_pipeline.pack_sequences(spark, docs, data_dir))
    assert Counter(pieces.doc_id[pieces.piece == 0]) == id_counts["source_mix"]
    assert pieces.groupby("sequence_id").length.sum().max() == 1024


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, None: 1}),
        ("exact_dedup", {1: 1, 5: 1, 6: 1, None: 1}),
        ("near_dedup", {1: 2, 3: 1, 6: 1, None: 1}),
        ("source_mix", {1: 4, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1, None: 2}),
        ("packing", {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, None: 1}),
    ],
)
def test_stage_handles_nulls_ties_duplicates_and_special_column_names(
    spark, data_dir, name, expected
):
    common, other, long = (
        " ".join(random_words(*args)) for args in [(0, 100), (1, 100), (2, 120_000)]
    )
    edge_cases = [
        *[(1, common, "web")] * 2,
        (2, common, None),
        (3, None, None),
        (4, "", "web"),
        (5, " \n", "web"),
        (6, long, "books"),
        (None, other, "web"),
    ]
    special_columns = [
        "_metadata",
        "a.b",
        "c d",
        "col",
        "draw",
        "target",
        "piece",
        "length",
        "ids",
    ]
    docs = create_local_df(
        spark, edge_cases, "doc_id bigint, text string, source string"
    )
    docs = with_clashing_columns(docs).withColumns(
        dict.fromkeys(special_columns, F.lit("mine"))
    )

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "packing":
        result_rows = result.where("piece = 0").collect()
    else:
        result_rows = result.collect()
        assert result.columns == docs.columns and set(result_rows) <= set(
            docs.collect()
        )
    assert Counter(row.doc_id for row in result_rows) == expected


def test_run_deletes_intermediate_stage_tables(spark, tiny_dir, monkeypatch):
    input_paths = []

    def record_input_path(spark, docs, sf_dir):
        input_paths.append(Path.from_uri(docs.inputFiles()[0]))
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_input_path) for name in "abc"]
    )
    n_rows = corpus_pipeline.run(spark, tiny_dir).count()
    assert n_rows == read_table(spark, tiny_dir, "documents").count()
    assert [path.exists() for path in input_paths] == [True, False, False]


@pytest.mark.parametrize("n_documents", [0, 1])
def test_run_handles_empty_or_single_document_input(
    spark, tiny_dir, tmp_path, n_documents
):
    for name in ("documents", "labels"):
        subset_df = read_table(spark, tiny_dir, name).limit(n_documents)
        subset_df.write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.select("doc_id").distinct().count() == n_documents
