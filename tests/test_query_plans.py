"""Scalability checks on the queries' physical plans."""

import re

import pytest

from framelens.queries.catalog import named_queries
from tests.support import session_settings

QUERIES = named_queries()
JIT_METHOD_LIMIT = 8_000


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    """Yield a function that returns a query's plan with AQE and auto-broadcast joins disabled."""

    def explain(name: str, mode: str = "formatted") -> str:
        QUERIES[name](spark, tiny_dir).explain(mode=mode)
        return capsys.readouterr().out

    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "player_ball_distances",
        "stratified_folds",
        "equal_width_bins",
    ],
)
def test_row_level_queries_scan_once_without_shuffle_or_python_udfs(plan_of, name):
    plan = plan_of(name, "simple")
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Sort", plan)


@pytest.mark.parametrize("name", ["roc_curve", "auc_by_match", "ball_height_density"])
def test_plans_avoid_cross_joins_and_partition_value_windows_by_slice(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop", plan)
    for window_keys in re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan
    ):
        assert "value#" not in window_keys or "slice#" in window_keys


def test_cumulative_counts_scan_input_once(plan_of):
    assert plan_of("roc_curve", "simple").count("FileScan") == 1


@pytest.mark.parametrize("name", ["engineer_features", "scoring_rate_all_features"])
def test_codegen_methods_are_within_jit_size_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_LIMIT
