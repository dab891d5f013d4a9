"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from framelens.operators import cumulative, lookup
from framelens.session import build_session
from framelens.sources.results import ResultFolder
from tests.odd_tables import write_edge_case_tables


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Tables with 1,200 frames."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Tables with 12,000 frames."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def holed_dir() -> str:
    """Tables with nulls in most columns and duplicate rows and keys. Skips if unavailable."""
    if not Path(_test_data_path("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder 'odd'")
    return _test_data_path("odd")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """The tiny tables with much more dirty data, hot keys, and degenerate columns and models."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture
def output(spark, tmp_path) -> ResultFolder:
    return ResultFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Treat every lookup table as too large to broadcast, as it may be on a cluster."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def with_many_slices(monkeypatch):
    """Split even small inputs into as many slices as a large table."""
    monkeypatch.setattr(cumulative, "SKETCHED_SHARE", 1.0)
