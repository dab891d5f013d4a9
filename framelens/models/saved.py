"""Model persistence as three plain tables that any tool can read and later runs can score from."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession

from framelens.models.scoring import score_with_all_models
from framelens.models.structures import (
    BOTH_KINDS,
    ClassCounts,
    LogisticModel,
    Model,
    Split,
    Tree,
)
from framelens.operators.preparation import FeaturePreprocessor, fill_missing
from framelens.runtime import collect_at_most, create_local_df, run_parallel
from framelens.sources.results import ResultFolder
from framelens.sources.tables import read_table

INPUTS_TABLE = "saved_inputs"
TREES_TABLE = "saved_trees"
COEFFICIENTS_TABLE = "saved_coefficients"
SCHEMAS = {
    INPUTS_TABLE: FeaturePreprocessor.SCHEMA,
    TREES_TABLE: "model string, node bigint, feature string, threshold double, "
    "n_neg bigint, n_pos bigint",
    COEFFICIENTS_TABLE: "model string, term string, coefficient double",
}
TABLE_BY_KIND = {Tree.KIND: TREES_TABLE, LogisticModel.KIND: COEFFICIENTS_TABLE}

# A leaf is stored with an empty feature name.
NO_SPLIT = Split("", 0.0)

# Models are sent to executors as literals in the query plan, so their size is checked on load.
MAX_SAVED_ROWS = 200_000


@dataclass(frozen=True)
class ModelSet:
    """Named models and their shared feature preprocessor."""

    preparation: FeaturePreprocessor
    models: Mapping[str, Model]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, kinds: Sequence[str] = BOTH_KINDS
    ) -> Self:
        """Load the models of the given ``kinds`` from the tables in ``folder``."""
        tables = [INPUTS_TABLE, *(TABLE_BY_KIND[kind] for kind in kinds)]
        loaders = [
            partial(_collect_saved_table, spark, folder, table) for table in tables
        ]
        rows_by_table = dict(zip(tables, run_parallel(spark, loaders), strict=True))
        preprocessor = FeaturePreprocessor.from_rows(rows_by_table[INPUTS_TABLE])
        models = {
            **_trees_from_rows(rows_by_table.get(TREES_TABLE, [])),
            **_logistic_models_from_rows(
                rows_by_table.get(COEFFICIENTS_TABLE, []), preprocessor
            ),
        }
        return cls(preprocessor, dict(sorted(models.items())))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the three model tables, keyed by the file names that ``load`` expects."""
        return {
            f"{INPUTS_TABLE}.parquet": self.preparation.to_table(spark),
            f"{TREES_TABLE}.parquet": node_table(spark, self.models),
            f"{COEFFICIENTS_TABLE}.parquet": coefficient_table(spark, self.models),
        }

    def save(self, folder: ResultFolder) -> None:
        """Write the three model tables, overwriting any existing ones."""
        folder.write_results(self.tables(folder.spark))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Impute missing feature values and score each row with every model."""
        return score_with_all_models(
            fill_missing(features_df, self.preparation.fill_values), self.models
        )


def save_preparation(preprocessor: FeaturePreprocessor, folder: ResultFolder) -> None:
    """Write only the fill values and scaling parameters, in the saved-model format."""
    folder.write(f"{INPUTS_TABLE}.parquet", preprocessor.to_table(folder.spark))


def load_preparation(spark: SparkSession, folder: str) -> FeaturePreprocessor:
    """Load the fill values and scaling parameters from ``folder``, which need not hold models."""
    return FeaturePreprocessor.from_rows(
        _collect_saved_table(spark, folder, INPUTS_TABLE)
    )


def read_saved_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the three model tables from ``folder``."""
    return read_table(spark, folder, table, SCHEMAS[table])


def node_table(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Build a DataFrame of the trees in ``models``, with one row per node."""
    rows = [
        (name, node, *tree.splits.get(node, NO_SPLIT), *counts)
        for name, tree in models.items()
        if isinstance(tree, Tree)
        for node, counts in tree.counts.items()
    ]
    return create_local_df(spark, rows, SCHEMAS[TREES_TABLE])


def coefficient_table(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Build a DataFrame of the logistic models in ``models``, with one row per term."""
    rows = [
        (name, term, coefficient)
        for name, model in models.items()
        if isinstance(model, LogisticModel)
        for term, coefficient in model.terms.items()
    ]
    return create_local_df(spark, rows, SCHEMAS[COEFFICIENTS_TABLE])


def _collect_saved_table(spark: SparkSession, folder: str, table: str) -> list[Row]:
    return collect_at_most(
        read_saved_table(spark, folder, table), MAX_SAVED_ROWS, f"rows in {table}"
    )


def _trees_from_rows(rows: Sequence[Row]) -> dict[str, Tree]:
    splits = defaultdict(dict)
    counts = defaultdict(dict)
    for row in rows:
        counts[row.model][row.node] = ClassCounts(row.n_neg, row.n_pos)
        if row.feature != NO_SPLIT.feature:
            splits[row.model][row.node] = Split(row.feature, row.threshold)
    return {name: Tree(splits[name], counts[name]) for name in counts}


def _logistic_models_from_rows(
    rows: Sequence[Row], preprocessor: FeaturePreprocessor
) -> dict[str, LogisticModel]:
    terms = defaultdict(dict)
    for row in rows:
        terms[row.model][row.term] = row.coefficient
    return {
        name: LogisticModel(
            coefficients.pop("intercept"), coefficients, preprocessor.scales
        )
        for name, coefficients in terms.items()
    }
