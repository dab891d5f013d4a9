"""Tests for import layering and README coverage of named queries."""

import re
from pathlib import Path

import pytest

from framelens.queries.catalog import named_queries

ROOT = Path(__file__).parent.parent
LAYERS = [
    "functions",
    "operators",
    "sources",
    "models",
    "plans",
    "streaming",
    "queries",
    "llm",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    higher_layers = set(LAYERS[LAYERS.index(layer) + 1 :])
    for module in (ROOT / "framelens" / layer).glob("*.py"):
        imported = re.findall(
            r"^from framelens\.(\w+)", module.read_text("utf-8"), re.MULTILINE
        )
        assert not higher_layers.intersection(imported), module.name


def test_every_named_query_is_documented():
    readme = (ROOT / "README.md").read_text("utf-8")
    for name, query in named_queries().items():
        assert query.__doc__ and f"`{name}`" in readme
