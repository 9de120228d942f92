"""Explicit schemas and readers for the tables the jobs consume.

Every reader passes a ``StructType`` so no inference pass runs over the data.
Column pruning and filters still reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.session import table_path

# Raw rows of the export sheets, all text as read, plus where they came from.
EMISSION_ROWS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("mtco2_per_day", T.StringType()),
])

# The same rows as a continuous load meets them, with the time each could first be read.
DELIVERY_ROWS = T.StructType([*EMISSION_ROWS.fields, T.StructField("seen_at", T.TimestampNTZType())])

# The loaded fact table: one row per (date, country, sector).
DAILY_EMISSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("mtco2_per_day", T.DoubleType()),
])

ENTITY_ALLOWLIST = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("note", T.StringType()),
])

MODEL_PREDICTIONS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Influence of each model feature in earlier back-tests.
DRIVER_RANKINGS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean_abs_shap", T.DoubleType()),
])

# The panel every report and series operator works on.
PANEL = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("entity", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

PREDICTIONS = MODEL_PREDICTIONS

SCHEMAS = {
    "emission_rows": EMISSION_ROWS,
    "delivery_rows": DELIVERY_ROWS,
    "daily_emissions": DAILY_EMISSIONS,
    "entity_allowlist": ENTITY_ALLOWLIST,
    "model_predictions": MODEL_PREDICTIONS,
    "workbook_files": WORKBOOK_FILES,
    "driver_rankings": DRIVER_RANKINGS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read parquet table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def emission_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "emission_rows")


def delivery_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delivery_rows")


def daily_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_emissions")


def entity_allowlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entity_allowlist")


def model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_predictions")


def workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_files")


def driver_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "driver_rankings")


def as_panel(fact: DataFrame) -> DataFrame:
    """Fact-table columns under the panel names the operators use."""
    return fact.select(
        "date",
        fact["country"].alias("entity"),
        fact["sector"].alias("category"),
        fact["mtco2_per_day"].alias("value"),
    )


def read_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table of ``base_dir`` as a panel."""
    return as_panel(daily_emissions(spark, base_dir))
