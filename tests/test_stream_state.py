"""Tests that per-batch count deltas sum to the counts over the latest revision of each fact."""

from collections import Counter
from itertools import product
from random import Random

from framelens.runtime import create_local_df
from framelens.streaming.verdicts import LABEL_TOPIC, FactCountsJob
from tests.support import rows

FACTS_SCHEMA = "frame_id bigint, topic int, revision int, value int"
FRAME_IDS = [-(2**63), -1, 0, 7, 2**63 - 1, *range(4_096, 4_096 * 300, 4_096)]


def expected_fact_counts(facts: list[tuple]) -> Counter:
    by_revision = sorted(facts, key=lambda fact: fact[2])
    latest_values = {
        (frame_id, topic): value for frame_id, topic, _, value in by_revision
    }
    return Counter(
        (topic, value, latest_values.get((frame_id, LABEL_TOPIC)))
        for (frame_id, topic), value in latest_values.items()
    )


def test_counts_are_independent_of_order_duplicates_and_batch_boundaries(
    spark, tmp_path, output
):
    rng = Random(0)
    input_dir = str(tmp_path / "facts")
    keys = rng.sample(list(product(FRAME_IDS, range(3), range(-1, 4))), 1_500)
    facts = [(*key, rng.choice([-1, 0, 1, None])) for key in keys] * 2
    rng.shuffle(facts)
    for end in (1_000, 2_000, 3_000):
        create_local_df(spark, facts[end - 1_000 : end], FACTS_SCHEMA).write.parquet(
            input_dir, "append"
        )
        job = FactCountsJob(
            spark.readStream.schema(FACTS_SCHEMA).parquet(input_dir), output, "counts"
        )
        counts = {tuple(key): n for *key, n in rows(job.catch_up())}
        assert counts == expected_fact_counts(facts[:end])
