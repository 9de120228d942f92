"""The exported result tables by name: where each lies, its columns and its row order.

Every table exists for all entities; most also for one chosen entity, without
the entity column.  Readers take the table of all entities where it exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.csv_files import read_results, write_result_csv


@dataclass(frozen=True)
class ResultTable:
    """Folder name of the table of all entities, schema (as DDL) and row order."""

    all_entities: str
    schema: str
    order: tuple[str, ...]
    keeps_entity: bool = False  # also in the table of one entity


RESULT_TABLES = {
    "panel": ResultTable("panel", "date date, entity string, category string, value double", ("entity", "date", "category"), True),
    "model_comparison": ResultTable("model_comparison_all", "entity string, model string, r2 double, rmse double, mae double, mape double",
                                    ("entity", "model")),
    "forecasts": ResultTable("forecasts_all", "entity string, date date, actual double, arima double, random_forest double, "
                             "gradient_boosting double, regularized_boosting double", ("entity", "date"), True),
    "feature_importance": ResultTable("feature_importance_all", "entity string, feature string, importance double",
                                      ("entity", "-importance", "feature")),
    "shap_importance": ResultTable("shap_all", "entity string, feature string, mean_abs_shap double",
                                   ("entity", "-mean_abs_shap", "feature")),
}


def _table(name: str) -> ResultTable:
    if name not in RESULT_TABLES:
        raise ValueError(f"unknown result table {name!r}; known are {sorted(RESULT_TABLES)}")
    return RESULT_TABLES[name]


def write_result(df: DataFrame, folder: str, name: str, one_entity: bool = False) -> str:
    """Write a result table under its name, for all entities or for one; returns its path."""
    table = _table(name)
    columns = [c for c in T.StructType.fromDDL(table.schema).names if c != "entity" or table.keeps_entity or not one_entity]
    order = [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in table.order if c.lstrip("-") in columns]
    path = f"{folder}/{name if one_entity else table.all_entities}"
    write_result_csv(df.select(*columns), path, order)
    return path


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A result table with its types, of all entities if there is one, else of one entity, else empty.

    The entity is null where the table of one entity does not name it.  An
    unknown name is an error.  Files are only read.
    """
    table = _table(name)
    return read_results(spark, [f"{folder}/{table.all_entities}", f"{folder}/{name}"], T.StructType.fromDDL(table.schema), ["entity"])
