"""Tests for source mixing: hand-computed targets, sampling accuracy and edge-case rows."""

import pytest

from framelens.llm import queries
from framelens.llm.mixing import CorpusMix, cyclic_weights, water_fill
from framelens.runtime import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.support import rows, session_settings, table, to_pandas

DOCS_SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        # 1,500-word budget: the first source hits its cap; its excess then caps the second.
        (1.5, [200.0, 600.0, 700.0]),
        (0.16, [100.0, 40.0, 20.0]),
        (5.0, [200.0, 600.0, 1200.0]),
    ],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, share, targets):
    sources = table(spark, source_size=[100, 300, 600], weight=[5.0, 2.0, 1.0])
    assert [row[-1] for row in rows(water_fill(sources, share, 2))] == pytest.approx(
        targets
    )


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    names = sorted(
        ["", "Z", "a", "é", "\uffff", "\U0001f600", *(f"s{i}" for i in range(40))]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(
            rows(cyclic_weights(table(spark, source=[None, *names] * 2), (5, 2, 1)))
        )
    assert weights == {name: (5, 2, 1)[i % 3] for i, name in enumerate([*names, None])}


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, holed_dir):
    mix = to_pandas(queries.source_mix(spark, holed_dir))
    assert mix.doc_id.is_unique and (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source", dropna=False)
    assert sources.target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (sources.source_size.first() == sources["size"].sum()).all()
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs = create_local_df(
        spark, [(i, "hot", "a " * (i % 7)) for i in range(3_000)], DOCS_SCHEMA
    )
    weights = table(spark, source=["hot"], weight=[1])

    def sample_docs(n_partitions, seed):
        mix = CorpusMix.plan(docs.repartition(n_partitions), weights, 1.3, seed=seed)
        return rows(mix.account().select("doc_id", "taken"))

    sample = sample_docs(1, seed=1)
    assert sample == sample_docs(5, seed=1) != sample_docs(1, seed=2)
    assert sum(n_words for _, n_words in sample) == pytest.approx(1.3 * 8_994, abs=3)


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    edge_cases = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, None),
        (2, "mute", ""),
        (3, "new", "c"),
    ]
    docs = with_clashing_columns(create_local_df(spark, edge_cases, DOCS_SCHEMA))
    mix = CorpusMix.plan(
        docs, table(spark, source=[None, "mute"], weight=[1.0, 1.0]), budget_share=9
    )
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    assert (
        rows(mixed_df.select("doc_id", "copies"))
        == [(1, "mine")] * 4 + [(None, "mine")] * 2
    )


def test_empty_corpus_returns_empty_mix(spark):
    assert (
        queries.plan_mix(create_local_df(spark, [], DOCS_SCHEMA)).account().count() == 0
    )
