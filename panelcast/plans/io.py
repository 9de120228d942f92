"""I/O jobs: workbook ingestion, database round trip, dashboard export and refresh.

Output folders default to fresh folders under the cluster's shared folder
(``spark.checkpoint.dir``); every job also accepts explicit paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.parsing import parse_day_first_date, parse_finite_number
from panelcast.operators import cleaning as cl
from panelcast.operators import evaluation as ev
from panelcast.operators import forecasting as fc
from panelcast.operators import reports as rep
from panelcast.operators.dashboard import dashboard_points
from panelcast.plans.models import backtest_results
from panelcast.session import run_dir
from panelcast.sources import tables
from panelcast.sources.csv_files import write_panel_csv
from panelcast.sources.jdbc import round_trip
from panelcast.sources.results import RESULT_TABLES, read_result, write_result
from panelcast.sources.workbooks import decode_workbooks, empty_files, raw_rows, read_binary_files, skipped_files


def _largest(panel: DataFrame) -> str | None:
    """Name of the entity with the largest total (a single scalar)."""
    row = rep.largest_entity(panel).first()
    return None if row is None else row[0]


def ingest_workbooks(spark: SparkSession, tables_dir: str, skipped_path: str | None = None) -> DataFrame:
    """Decode every workbook file into raw sheet rows; skipped files are written to ``skipped_path``."""
    decoded = decode_workbooks(tables.workbook_files(spark, tables_dir)).checkpoint(eager=True)
    path = skipped_path or f"{run_dir(spark, 'workbooks')}/skipped_files"
    skipped_files(decoded).write.mode("overwrite").parquet(path)
    return raw_rows(decoded)


def workbook_panel(raw: DataFrame) -> DataFrame:
    """Decoded sheet rows to a valid panel, keeping the first row per key by (path, row number)."""
    parsed = raw.select(
        "source", "row_no",
        parse_day_first_date("date").alias("date"), "country", "sector",
        parse_finite_number("mtco2_per_day").alias("value"),
    )
    kept = cl.dedupe_first(cl.drop_incomplete(parsed), order=["source", "row_no"])
    return kept.select("date", F.col("country").alias("entity"), F.col("sector").alias("category"), "value")


def workbooks_to_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw workbook files straight to a valid daily panel (no allow-list)."""
    return workbook_panel(raw_rows(decode_workbooks(tables.workbook_files(spark, tables_dir))))


def ingest_workbook_folder(spark: SparkSession, folder: str, csv_path: str | None = None) -> DataFrame:
    """Load all workbooks under ``folder`` into one daily panel and report on every file.

    The panel is written to ``csv_path`` (by default under the shared folder)
    as tidy CSV, ordered by entity, date and category.  Where files overlap, the
    first row per key by path and sheet row is loaded.  The report has a row per
    file with its path inside the folder.  ``status`` is ``loaded``,
    ``unreadable`` (no workbook, or damaged) or ``other_layout`` (no such sheet,
    or not its four columns).  ``rows_read`` splits into ``rows_incomplete``,
    ``rows_duplicate`` and ``rows_loaded``.  Files whose name starts with ``_``
    or ``.`` are hidden from Spark and left out.
    """
    base = run_dir(spark, "workbook_folder")
    decode_workbooks(read_binary_files(spark, folder, "*"), strict=True).write.parquet(f"{base}/decoded")
    decoded = spark.read.parquet(f"{base}/decoded")
    parsed = raw_rows(decoded).select(
        "source", "row_no", parse_day_first_date("date").alias("date"), F.nullif("country", F.lit("")).alias("country"),
        F.nullif("sector", F.lit("")).alias("sector"), parse_finite_number("mtco2_per_day").alias("value"))
    kept = cl.dedupe_first(cl.drop_incomplete(parsed), order=["source", "row_no"])
    kept.write.parquet(f"{base}/kept")
    kept = spark.read.parquet(f"{base}/kept")
    write_panel_csv(kept.select("date", F.col("country").alias("entity"), F.col("sector").alias("category"), "value"),
                    csv_path or f"{base}/panel_csv")

    no = F.lit(0).cast("bigint")
    status = F.when(F.col("file_status") == "file", "loaded").when(F.col("file_status") == "no_sheet", "other_layout").otherwise("unreadable")
    files = decoded.where("file_status != 'ok'").select("source", status.alias("status"), no.alias("read"), no.alias("incomplete"), no.alias("loaded"))
    empty = empty_files(spark, folder).select(F.col("path").alias("source"), F.lit("unreadable").alias("status"))
    read = parsed.groupBy("source").agg(F.count("*").alias("read"), F.count_if(~cl.is_complete()).alias("incomplete"))
    loaded = kept.groupBy("source").agg(F.count("*").alias("loaded"))
    counts = files.unionByName(empty, allowMissingColumns=True).unionByName(read, allowMissingColumns=True).unionByName(loaded, allowMissingColumns=True).groupBy("source").agg(
        F.max("status").alias("status"), *[F.coalesce(F.sum(c), no).alias(f"rows_{c}") for c in ("read", "incomplete", "loaded")])
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    return counts.select(F.substring("source", F.lit(len(root) + 2), F.char_length("source")).alias("path"), "status", "rows_read",
                         "rows_incomplete", (F.col("rows_read") - F.col("rows_incomplete") - F.col("rows_loaded")).alias("rows_duplicate"),
                         "rows_loaded")


def database_round_trip(spark: SparkSession, tables_dir: str, entity: str | None = None,
                        url: str | None = None) -> DataFrame:
    """Write the fact table to a database and read one entity back, filtered by the database."""
    fact = tables.daily_emissions(spark, tables_dir)
    subject = entity if entity is not None else _largest(tables.as_panel(fact))
    if subject is None:
        return fact.select("date", "country", "sector", "mtco2_per_day").where(F.lit(False))
    return round_trip(fact, subject, url=url)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def export_tables(panel: DataFrame, results: DataFrame, target: str | None) -> dict[str, DataFrame]:
    """The eight dashboard tables by folder name, from the panel and a checkpointed back-test result table."""
    comparison = ev.model_comparison(fc.predictions(results))
    forecasts = ev.forecast_table(fc.predictions(results))
    shap = fc.ranked_scores(results, "shap", "mean_abs_shap")
    importance = fc.ranked_scores(results, "importance", "importance")
    is_target = F.col("entity") == F.lit(target)
    return {
        "panel": panel,
        "model_comparison_all": comparison,
        "forecasts_all": forecasts,
        "shap_all": shap,
        "model_comparison": comparison.where(is_target),
        "forecasts": forecasts.where(is_target),
        "feature_importance": importance.where(is_target),
        "shap_importance": shap.where(is_target),
    }


def export_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   entity: str | None = None) -> DataFrame:
    """Back-test every entity once and write the eight dashboard tables as CSV.

    Returns a manifest: table name, path and row count.
    """
    out = out_dir or run_dir(spark, "export")
    panel = tables.read_panel(spark, tables_dir)
    target = entity if entity is not None else _largest(panel)
    results = backtest_results(spark, tables_dir)
    manifest = []
    for name, df in export_tables(panel, results, target).items():
        of_all = {table.all_entities: key for key, table in RESULT_TABLES.items()}
        path = write_result(df, out, of_all.get(name, name), one_entity=name not in of_all)
        manifest.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def read_results(spark: SparkSession, tables_dir: str, results_dir: str | None = None,
                 name: str = "model_comparison") -> DataFrame:
    """Read a named result table for the dashboard, preferring the all-entity file.

    Takes the all-entity file of ``results_dir`` when it exists, else the
    single-entity one, else an empty table with the table's schema; the folder
    is only read.  Without a folder, the comparison of the stored predictions
    is exported to a new one first.
    """
    folder = results_dir or run_dir(spark, "results")
    if results_dir is None:
        write_result(ev.model_comparison(tables.model_predictions(spark, tables_dir)), folder, "model_comparison")
    return read_result(spark, folder, name)


def export_stored_results(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Export the panel and what earlier back-tests left: comparison, forecasts and drivers of all entities."""
    predictions = tables.model_predictions(spark, tables_dir)
    write_result(tables.read_panel(spark, tables_dir), folder, "panel")
    write_result(ev.model_comparison(predictions), folder, "model_comparison")
    write_result(ev.forecast_table(predictions), folder, "forecasts")
    write_result(tables.driver_rankings(spark, tables_dir), folder, "shap_importance")


def entity_dashboard(spark: SparkSession, tables_dir: str, entity: str | None = None,
                     results_dir: str | None = None) -> DataFrame:
    """Every plotted value of the dashboard, read from the exported tables.

    Without ``results_dir`` the stored results are exported to a new folder
    first.  ``entity`` picks one entity by its exact name; tables that don't
    name their only entity are taken to be about it.
    """
    folder = results_dir or run_dir(spark, "results")
    if results_dir is None:
        export_stored_results(spark, tables_dir, folder)

    def table(name: str) -> DataFrame:
        rows = read_result(spark, folder, name)
        return rows if entity is None else rows.fillna({"entity": entity}).where(F.col("entity") == entity)

    return dashboard_points(*map(table, ("panel", "model_comparison", "forecasts", "shap_importance")))


def dashboard_refresh(spark: SparkSession, tables_dir: str, entity: str | None = None,
                      categories: Sequence[str] | None = None, results_dir: str | None = None) -> DataFrame:
    """One dashboard refresh for an entity and a set of sectors.

    Reads the comparison results, slices the panel, and returns one row:
    the entity, its KPIs (total, mean daily total, days), the number of
    points of the daily chart, and the best model with its rounded R².
    """
    panel = tables.read_panel(spark, tables_dir)
    if entity is None:
        # Default: the largest entity that has stored predictions, else the largest overall.
        predicted = tables.model_predictions(spark, tables_dir).select("entity").distinct()
        entity = _largest(rep.restrict(panel, predicted)) or _largest(panel)
    subject = entity
    comparison = read_results(spark, tables_dir, results_dir)
    best = ev.best_model(comparison.where(F.col("entity") == F.lit(subject)))
    kpis = rep.slice_kpis(panel, subject, categories).withColumn("entity", F.lit(subject))
    chart = rep.slice_daily_totals(panel, subject, categories).agg(
        F.count(F.lit(1)).alias("chart_points")).withColumn("entity", F.lit(subject))
    return (kpis.join(chart, on="entity", how="left")
            .join(best.select("entity", F.col("model").alias("best_model"), F.col("r2").alias("best_r2")),
                  on="entity", how="left")
            .select("entity", "total_value", "mean_daily_total", "days", "chart_points", "best_model", "best_r2"))
