"""Load jobs: raw export rows to the fact table, with audits and quarantine.

The full load (:func:`load_fact_table`) runs parse → drop incomplete →
allow-list → first row per key, checks the table constraints on the result
and fails on any violation, then replaces the fact table partitioned by year.
The cleaned rows are checkpointed once (to the cluster's checkpoint folder)
so the constraint check and the write do not recompute the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import cleaning as cl
from panelcast.operators import reconciliation as rc
from panelcast.session import run_dir
from panelcast.sources import tables
from panelcast.sources.csv_files import path_exists, write_panel_csv


class ConstraintViolation(RuntimeError):
    """Raised when a candidate fact table breaks a table constraint."""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.emission_rows(spark, tables_dir)


def _allow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.entity_allowlist(spark, tables_dir)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date text and the parsed day-first date of every export row."""
    return cl.parse_dates(_raw(spark, tables_dir))


def coerce_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw measure text and the parsed finite number of every export row."""
    return cl.coerce_values(_raw(spark, tables_dir))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows under panel column names, still as text."""
    return cl.normalize_columns(_raw(spark, tables_dir))


def keep_allowlisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose country is exactly on the allow-list."""
    return cl.keep_allowlisted(_raw(spark, tables_dir), _allow(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed export rows with no missing or unparseable panel field."""
    return cl.drop_incomplete(cl.parse_rows(_raw(spark, tables_dir)))


def dedupe_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row in file order for each key among complete parsed rows."""
    complete = cl.drop_incomplete(cl.parse_rows(_raw(spark, tables_dir)))
    return cl.dedupe_first(complete).select(*cl.NATURAL_KEY, "value", "source", "landed_at", "row_no")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the parsed export rows taken as a candidate table."""
    return cl.check_constraints(cl.parse_rows(_raw(spark, tables_dir), with_id=False))


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows read, incomplete, not listed, duplicate and loaded."""
    return cl.load_audit_by_file(_raw(spark, tables_dir), _allow(spark, tables_dir))


def revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and sector: keys restated by later export rows and the size of the restatements."""
    return cl.revision_summary(_raw(spark, tables_dir), _allow(spark, tables_dir))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: the span of days it holds and how late it landed after them."""
    return cl.delivery_latency(_raw(spark, tables_dir))


def near_miss_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings the load discards although the allow-list holds the same name."""
    return rc.near_miss_names(_raw(spark, tables_dir), _allow(spark, tables_dir))


def reconcile_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key on which the fact table and the cleaned exports disagree."""
    expected = cl.clean_panel(_raw(spark, tables_dir), _allow(spark, tables_dir))
    return rc.reconcile_panels(expected, tables.read_panel(spark, tables_dir))


def approx_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact complete-row count and estimated distinct keys, entities and days."""
    return cl.approx_load_audit(_raw(spark, tables_dir))


def add_delivery_sketches(raw: DataFrame, path: str) -> DataFrame:
    """Store the summaries of deliveries at ``path`` that it does not hold yet; returns all of them.

    Only rows of new deliveries are summarised; those stored are not read again.
    """
    spark = raw.sparkSession
    delivery = ["source", "landed_at"]
    if path_exists(spark, path):
        raw = raw.join(spark.read.parquet(path).select(*delivery), delivery, "left_anti")
    cl.delivery_sketches(raw).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def running_load_audit(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """After each delivery: exact complete rows and estimated distinct keys, entities and days so far."""
    stored = add_delivery_sketches(_raw(spark, tables_dir), path or f"{run_dir(spark, 'audit')}/delivery_sketches")
    return cl.running_audit(stored)


def quarantine_rejected(raw: DataFrame, allowlist: DataFrame, path: str) -> DataFrame:
    """Write rejected rows with their raw text and reason to ``path``; return them.

    The raw rows are read and classified once, into a staging table.  The
    returned frame reads the quarantine back, so callers see exactly what was
    written.
    """
    spark = raw.sparkSession
    staged = f"{run_dir(spark, 'classified')}/rows"
    classified = cl.classify_rows(raw, allowlist, keep_text=True)
    classified.write.parquet(staged)
    rejected = cl.rejections(spark.read.schema(classified.schema).parquet(staged), carried=cl.RAW_TEXT)
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def rejected_rows(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every export row the load does not keep, with its first reason; quarantined as a side effect."""
    path = quarantine_path or f"{run_dir(spark, 'quarantine')}/rejected"
    quarantined = quarantine_rejected(_raw(spark, tables_dir), _allow(spark, tables_dir), path)
    return quarantined.select(*cl.ROW_ID, "reason")


def clean_emission_rows(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """The valid daily panel, written as a tidy CSV ordered by entity, date and category.

    Returns the rows as they were cleaned: a CSV cannot tell empty text from
    missing text, nor hold line breaks safely.
    """
    path = csv_path or f"{run_dir(spark, 'tidy_csv')}/daily_emissions_csv"
    staged = f"{run_dir(spark, 'clean')}/panel"
    cl.clean_panel(_raw(spark, tables_dir), _allow(spark, tables_dir)).write.parquet(staged)
    panel = spark.read.parquet(staged)
    write_panel_csv(panel, path)
    return panel


def assert_constraints(candidate: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any rule of the fact table is broken."""
    broken = candidate.transform(cl.check_constraints).where(~F.col("ok")).collect()
    if broken:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in broken)
        raise ConstraintViolation(f"candidate fact table violates: {detail}")


def load_fact_table(raw: DataFrame, allowlist: DataFrame, table_path: str) -> DataFrame:
    """Clean, check and replace the fact table at ``table_path``; return the one-row audit.

    The raw rows are read once: a single grouped pass yields the kept rows
    and every count, and is written as a staging table under the shared
    folder, so the constraint check, the write and the audit all read it
    (and the lineage back to the raw rows is cut).
    The table is written partitioned by year and range-partitioned by date, so
    files hold contiguous, sorted days and a rerun on the same input writes the
    same table.  An id is the day's number and the row's position within that
    day, by country and sector; the same shuffle serves ids and files.
    Fails before writing when a constraint is broken.
    """
    spark = raw.sparkSession
    staged = f"{run_dir(spark, 'load')}/groups"
    cl.load_groups(raw, allowlist).write.parquet(staged)
    groups = spark.read.parquet(staged)
    kept = groups.where(F.col("class") == "listed").select(*cl.NATURAL_KEY, "value")
    assert_constraints(kept)
    position = F.row_number().over(Window.partitionBy("date").orderBy("country", "sector"))
    ordered = (kept.repartitionByRange("date").withColumn("year", F.year("date"))
               .withColumn("id", F.shiftleft(F.unix_date("date").cast("bigint"), 32) + position)
               .sortWithinPartitions("year", "date", "country", "sector"))
    fact = ordered.select("id", "date", "country", "sector",
                          F.col("value").alias("mtco2_per_day"), "year")
    fact.write.mode("overwrite").partitionBy("year").parquet(table_path)
    return cl.audit_from_groups(groups)


def load_daily_emissions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The whole load into a fact table under the shared folder; returns the load audit."""
    path = table_path or f"{run_dir(spark, 'fact_table')}/daily_emissions"
    return load_fact_table(_raw(spark, tables_dir), _allow(spark, tables_dir), path)


def upsert_fact_table(fact: DataFrame, batch: DataFrame, max_id: int | None = None) -> DataFrame:
    """Merge a cleaned batch (date, country, sector, value) into fact rows by key.

    Batch rows replace the value of an existing key and keep its id; new keys
    get ids above ``max_id`` (unique, not dense); keys only in ``fact`` keep
    their row.  One full outer join on the natural key.
    """
    old = fact.select("id", *cl.NATURAL_KEY, F.col("mtco2_per_day").alias("_old"))
    new = batch.select(*cl.NATURAL_KEY, F.col("value").alias("_new"))
    merged = old.join(new, on=cl.NATURAL_KEY, how="full_outer")
    if max_id is None:
        # A single scalar aggregate over the id column only.
        max_id = fact.agg(F.max("id")).first()[0] or 0
    fresh = (merged.where(F.col("id").isNull())
             .select(*cl.NATURAL_KEY, "_new")
             .select((F.lit(max_id + 1) + F.monotonically_increasing_id()).alias("id"), *cl.NATURAL_KEY,
                     F.col("_new").alias("mtco2_per_day")))
    kept = merged.where(F.col("id").isNotNull()).select(
        "id", *cl.NATURAL_KEY, F.coalesce(F.col("_new"), F.col("_old")).alias("mtco2_per_day"))
    return kept.unionByName(fresh)


def upsert_in_place(spark: SparkSession, table_path: str, raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Merge cleaned export rows into the year-partitioned fact table at ``table_path``.

    Only the year partitions the batch touches are read, merged and
    rewritten (dynamic partition overwrite); other years are untouched.  The
    merge is checkpointed before the write, because Spark cannot overwrite a
    path it is still reading.  Rerunning the same batch changes nothing:
    every key then exists and keeps its id.  Returns the whole table.
    """
    fact = spark.read.parquet(table_path)
    batch = cl.clean_rows(raw, allowlist).select(*cl.NATURAL_KEY, "value").checkpoint(eager=True)
    years = [r[0] for r in batch.select(F.year("date")).distinct().collect()]
    if not years:
        return spark.read.parquet(table_path).select("id", *cl.NATURAL_KEY, "mtco2_per_day")
    max_id = fact.agg(F.max("id")).first()[0] or 0
    touched = fact.where(F.col("year").isin(years))
    merged = (upsert_fact_table(touched, batch, max_id).withColumn("year", F.year("date"))
              .checkpoint(eager=True))
    (merged.repartitionByRange("year", "country", "date").sortWithinPartitions("year", "country", "date", "sector")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(table_path))
    return spark.read.parquet(table_path).select("id", *cl.NATURAL_KEY, "mtco2_per_day")


__all__ = ["ConstraintViolation"]


# --- Equivalent SQL (DuckDB) ------------------------------------------------

# Parsed export rows: the same date and number rules as the Spark parsers.
PARSED_CTE = r"""
p AS (SELECT source, landed_at, row_no, country, sector, date AS raw_date, mtco2_per_day AS raw_value,
        CASE WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
               THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
             WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS pdate,
        TRY_CAST(regexp_extract(mtco2_per_day,
          '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS v0
      FROM emission_rows),
q AS (SELECT *, CASE WHEN isfinite(v0) THEN v0 END AS value FROM p),
c AS (SELECT *,
        (pdate IS NOT NULL AND country IS NOT NULL AND sector IS NOT NULL AND value IS NOT NULL) AS complete,
        coalesce(country IN (SELECT country FROM entity_allowlist WHERE country IS NOT NULL), false) AS inlist
      FROM q),
r AS (SELECT *, CASE WHEN NOT complete THEN 'incomplete' WHEN NOT inlist THEN 'not_listed' END AS r0 FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY pdate, country, sector
                                   ORDER BY landed_at, source, row_no) AS rn
      FROM r WHERE r0 IS NULL)
"""

PARSE_DATES_SQL = "WITH " + PARSED_CTE + "SELECT source, landed_at, row_no, raw_date, pdate AS date FROM q"

COERCE_VALUES_SQL = "WITH " + PARSED_CTE + "SELECT source, landed_at, row_no, raw_value, value FROM q"

NORMALIZE_COLUMNS_SQL = """
SELECT source, landed_at, row_no, date, country AS entity, sector AS category, mtco2_per_day AS value
FROM emission_rows
"""

KEEP_ALLOWLISTED_SQL = """
SELECT * FROM emission_rows WHERE country IN (SELECT country FROM entity_allowlist)
"""

DROP_INCOMPLETE_SQL = "WITH " + PARSED_CTE + """
SELECT source, landed_at, row_no, pdate AS date, country, sector, value FROM c WHERE complete
"""

DEDUPE_FIRST_SQL = "WITH " + PARSED_CTE + """
SELECT pdate AS date, country, sector, value, source, landed_at, row_no FROM c WHERE complete
QUALIFY row_number() OVER (PARTITION BY pdate, country, sector ORDER BY landed_at, source, row_no) = 1
"""

CHECK_CONSTRAINTS_SQL = "WITH " + PARSED_CTE + """,
v AS (
  SELECT 'null_date' AS rule, count(*) FILTER (WHERE pdate IS NULL) AS violations FROM q
  UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM q
  UNION ALL SELECT 'null_sector', count(*) FILTER (WHERE sector IS NULL) FROM q
  UNION ALL SELECT 'null_value', count(*) FILTER (WHERE value IS NULL) FROM q
  UNION ALL SELECT 'key_too_long', count(*) FILTER (WHERE length(country) > 50 OR length(sector) > 50) FROM q
  UNION ALL SELECT 'duplicate_key', count(*) - count(DISTINCT (pdate, country, sector)) FROM q
            WHERE pdate IS NOT NULL AND country IS NOT NULL AND sector IS NOT NULL)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS ok FROM v
"""

REJECTED_ROWS_SQL = "WITH " + PARSED_CTE + """
SELECT source, landed_at, row_no, r0 AS reason FROM r WHERE r0 IS NOT NULL
UNION ALL
SELECT source, landed_at, row_no, 'duplicate' FROM k WHERE rn > 1
"""

LOAD_AUDIT_BY_FILE_SQL = "WITH " + PARSED_CTE + """,
f AS (SELECT source, landed_at, count(*) AS rows_read,
             count(*) FILTER (WHERE r0 = 'incomplete') AS rows_incomplete,
             count(*) FILTER (WHERE r0 = 'not_listed') AS rows_not_listed
      FROM r GROUP BY 1, 2),
d AS (SELECT source, landed_at, count(*) FILTER (WHERE rn > 1) AS rows_duplicate,
             count(*) FILTER (WHERE rn = 1) AS rows_loaded
      FROM k GROUP BY 1, 2)
SELECT source, landed_at, rows_read, rows_incomplete, rows_not_listed,
       CAST(coalesce(rows_duplicate, 0) AS BIGINT) AS rows_duplicate,
       CAST(coalesce(rows_loaded, 0) AS BIGINT) AS rows_loaded
FROM f LEFT JOIN d USING (source, landed_at)
"""

CLEAN_EMISSION_ROWS_SQL = "WITH " + PARSED_CTE + """
SELECT pdate AS date, country AS entity, sector AS category, value FROM k WHERE rn = 1
"""

LOAD_DAILY_EMISSIONS_SQL = "WITH " + PARSED_CTE + """
SELECT (SELECT count(*) FROM r) AS rows_read,
       (SELECT count(*) FROM r WHERE r0 = 'incomplete') AS rows_incomplete,
       (SELECT count(*) FROM r WHERE r0 = 'not_listed') AS rows_not_listed,
       (SELECT count(*) FROM k WHERE rn > 1) AS rows_duplicate,
       (SELECT count(*) FROM k WHERE rn = 1) AS rows_loaded,
       (SELECT count(DISTINCT country) FROM k WHERE rn = 1) AS entities,
       (SELECT count(DISTINCT pdate) FROM k WHERE rn = 1) AS days
"""

UPSERT_DAILY_EMISSIONS_SQL = "WITH " + PARSED_CTE + """,
b AS (SELECT pdate AS date, country, sector, value FROM k WHERE rn = 1)
SELECT coalesce(o.date, b.date) AS date, coalesce(o.country, b.country) AS country,
       coalesce(o.sector, b.sector) AS sector, coalesce(b.value, o.mtco2_per_day) AS mtco2_per_day
FROM daily_emissions o FULL OUTER JOIN b
  ON o.date = b.date AND o.country = b.country AND o.sector = b.sector
"""

REVISION_SUMMARY_SQL = "WITH " + PARSED_CTE + """,
kk AS (SELECT pdate, country, sector, value,
              first_value(value) OVER (PARTITION BY pdate, country, sector
                                       ORDER BY landed_at, source, row_no) AS fv
       FROM k),
per_key AS (SELECT country, sector, pdate, count(*) AS n, sum(abs(value - fv)) AS s, max(abs(value - fv)) AS mx
            FROM kk GROUP BY 1, 2, 3)
SELECT country AS entity, sector AS category, count(*) AS keys,
       count(*) FILTER (WHERE mx > 0) AS revised_keys, CAST(sum(n - 1) AS BIGINT) AS later_rows,
       CASE WHEN sum(n - 1) > 0 THEN sum(s) / sum(n - 1) END AS mean_abs_revision,
       CASE WHEN sum(n - 1) > 0 THEN max(mx) END AS max_abs_revision
FROM per_key GROUP BY 1, 2
"""

DELIVERY_LATENCY_SQL = "WITH " + PARSED_CTE + """
SELECT source, landed_at, count(*) AS rows, count(pdate) AS dated_rows,
       min(pdate) AS oldest_day, max(pdate) AS newest_day,
       CAST(datediff('day', max(pdate), CAST(landed_at AS DATE)) AS INTEGER) AS days_after_newest,
       CAST(datediff('day', min(pdate), CAST(landed_at AS DATE)) AS INTEGER) AS days_after_oldest
FROM q GROUP BY source, landed_at
"""
