"""Series and feature jobs: daily totals, dense calendars, features and splits.

Each job takes ``(spark, tables_dir)``.  ``model_training_rows`` also writes
the modelling input, partitioned by entity, so the per-entity model fits read
exactly the files of their entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluation as ev
from panelcast.operators import features as ft
from panelcast.operators import series as se
from panelcast.session import run_dir
from panelcast.sources.tables import read_panel


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.daily_series(read_panel(spark, tables_dir))


def _dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.interpolate_gaps(_series(spark, tables_dir))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per entity and observed day."""
    return _series(spark, tables_dir)


def densify_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of each entity's range; y NULL where unobserved."""
    return se.densify_daily(_series(spark, tables_dir))


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense daily series with gaps filled linearly in time."""
    return _dense(spark, tables_dir)


def gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed range, observed and missing days and the longest gap per entity."""
    return se.gap_summary(_series(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense y 1, 7 and 30 days earlier."""
    return ft.lag_features(_dense(spark, tables_dir))


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of the seven days before each day."""
    return ft.rolling_features(_dense(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of week (Monday 0) and month for each dense day."""
    return ft.calendar_features(_dense(spark, tables_dir))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature table without warm-up rows."""
    return ft.feature_table(_dense(spark, tables_dir))


def eligible_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which entities have enough feature rows to model."""
    return ft.eligible_series(_series(spark, tables_dir))


def split_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80/20 chronological split date of each entity."""
    return ft.split_series(_series(spark, tables_dir))


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row flagged train or test (the split date itself trains)."""
    return ft.feature_table(_dense(spark, tables_dir), keep_split=True).select("entity", "date", "is_test")


TRAINING_COLUMNS = ["entity", "date", "y", "is_filled", *ft.FEATURES[:5], "dayofweek", "month", "is_test"]
TRAINING_BUCKETS = 64


def write_model_training_rows(rows: DataFrame, path: str) -> None:
    """Persist the modelling input in a fixed number of buckets by entity, sorted by date.

    All rows of an entity lie in one bucket, and the number of folders does
    not grow with the entities.
    """
    bucket = F.pmod(F.hash("entity"), F.lit(TRAINING_BUCKETS))
    (rows.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "entity", "date")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def model_training_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Feature rows of eligible entities flagged train or test, persisted in buckets by entity.

    Returns the persisted table as read back from ``path`` (by default a
    fresh folder under the shared folder).
    """
    target = path or f"{run_dir(spark, 'model_rows')}/model_training_rows"
    rows = ft.model_rows(_dense(spark, tables_dir)).select(*TRAINING_COLUMNS)
    write_model_training_rows(rows, target)
    return spark.read.schema(rows.schema).parquet(target).select(*TRAINING_COLUMNS)


def baseline_forecast_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of naive forecasts (lag_1, lag_7, roll_mean_7) on each eligible entity's test days."""
    return ev.regression_metrics(ev.naive_predictions(ft.model_rows(_dense(spark, tables_dir))))


# --- Equivalent SQL (DuckDB) ------------------------------------------------

# Daily series, calendar and interpolated dense series, as common table expressions.
DENSE_CTE = """
d AS (SELECT country AS entity, date, sum(mtco2_per_day) AS y FROM daily_emissions GROUP BY 1, 2),
r AS (SELECT entity, min(date) AS f, max(date) AS l, datediff('day', min(date), max(date)) + 1 AS n
      FROM d GROUP BY 1),
cal AS (SELECT entity, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM r),
j AS (SELECT cal.entity, cal.date, d.y, d.date AS od FROM cal LEFT JOIN d USING (entity, date)),
nb AS (SELECT *,
         last_value(od IGNORE NULLS) OVER (PARTITION BY entity ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
         last_value(y IGNORE NULLS) OVER (PARTITION BY entity ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS py,
         first_value(od IGNORE NULLS) OVER (PARTITION BY entity ORDER BY date
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
         first_value(y IGNORE NULLS) OVER (PARTITION BY entity ORDER BY date
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ny
       FROM j),
dense AS (SELECT entity, date,
            CASE WHEN od IS NOT NULL THEN y
                 ELSE py + (ny - py) * datediff('day', pd, date) / datediff('day', pd, nd) END AS y,
            od IS NULL AS is_filled
          FROM nb),
feat AS (SELECT entity, date, y, is_filled,
           lag(y, 1) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7, lag(y, 30) OVER w AS lag_30,
           CASE WHEN count(y) OVER w7 = 7 THEN avg(y) OVER w7 END AS roll_mean_7,
           CASE WHEN count(y) OVER w7 = 7 THEN stddev_samp(y) OVER w7 END AS roll_std_7,
           CAST(isodow(date) - 1 AS INTEGER) AS dayofweek, CAST(month(date) AS INTEGER) AS month
         FROM dense
         WINDOW w AS (PARTITION BY entity ORDER BY date),
                w7 AS (PARTITION BY entity ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
split AS (SELECT entity, n, f, CAST(f + CAST(floor(CAST(0.8 AS DOUBLE) * n) AS INTEGER) AS DATE) AS split_date
          FROM r)
"""

DAILY_SERIES_SQL = "WITH " + DENSE_CTE + "SELECT entity, date, y FROM d"

DENSIFY_DAILY_SQL = "WITH " + DENSE_CTE + "SELECT entity, date, y, od IS NULL AS is_missing FROM j"

INTERPOLATE_GAPS_SQL = "WITH " + DENSE_CTE + "SELECT entity, date, y, is_filled FROM dense"

LAG_FEATURES_SQL = "WITH " + DENSE_CTE + "SELECT entity, date, y, lag_1, lag_7, lag_30 FROM feat"

ROLLING_FEATURES_SQL = "WITH " + DENSE_CTE + "SELECT entity, date, y, roll_mean_7, roll_std_7 FROM feat"

CALENDAR_FEATURES_SQL = "WITH " + DENSE_CTE + "SELECT entity, date, dayofweek, month FROM feat"

BUILD_FEATURES_SQL = "WITH " + DENSE_CTE + """
SELECT entity, date, y, is_filled, lag_1, lag_7, lag_30, roll_mean_7, roll_std_7, dayofweek, month
FROM feat JOIN r USING (entity) WHERE date >= f + 30
"""

ELIGIBLE_SERIES_SQL = "WITH " + DENSE_CTE + """
SELECT entity, CAST(n AS BIGINT) AS dense_days, CAST(greatest(0, n - 30) AS BIGINT) AS feature_rows,
       greatest(0, n - 30) >= 60 AS eligible
FROM r
"""

SPLIT_SERIES_SQL = "WITH " + DENSE_CTE + """
SELECT entity, CAST(n AS BIGINT) AS dense_days, split_date,
       CAST(datediff('day', f, split_date) AS BIGINT) AS train_days,
       CAST(n - datediff('day', f, split_date) AS BIGINT) AS test_days
FROM split
"""

SPLIT_FEATURES_SQL = "WITH " + DENSE_CTE + """
SELECT entity, date, date > split_date AS is_test
FROM feat JOIN split USING (entity) WHERE date >= f + 30
"""

MODEL_TRAINING_ROWS_SQL = "WITH " + DENSE_CTE + """
SELECT entity, date, y, is_filled, lag_1, lag_7, lag_30, roll_mean_7, roll_std_7, dayofweek, month,
       date > split_date AS is_test
FROM feat JOIN split USING (entity) WHERE date >= f + 30 AND n >= 90
"""

GAP_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT country AS entity, date FROM daily_emissions),
g AS (SELECT entity, date, datediff('day', date, lead(date) OVER (PARTITION BY entity ORDER BY date)) - 1 AS gap
      FROM d)
SELECT entity, min(date) AS first_date, max(date) AS last_date, count(*) AS observed_days,
       CAST(datediff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap,
       datediff('day', min(date), max(date)) + 1 >= 90 AS eligible
FROM g GROUP BY entity
"""

BASELINE_FORECAST_SCORES_SQL = "WITH " + DENSE_CTE + """,
test AS (SELECT feat.* FROM feat JOIN split USING (entity)
         WHERE date > split_date AND date >= f + 30 AND n >= 90),
p AS (SELECT entity, 'lag_1' AS model, y AS actual, lag_1 AS prediction FROM test
      UNION ALL SELECT entity, 'lag_7', y, lag_7 FROM test
      UNION ALL SELECT entity, 'roll_mean_7', y, roll_mean_7 FROM test),
u AS (SELECT entity, model, actual, prediction - actual AS e FROM p WHERE prediction IS NOT NULL),
g AS (SELECT entity, model, count(*) AS n, sum(e * e) AS sse, sum(abs(e)) AS sae,
             sum(abs(e) / greatest(abs(actual), 2.220446049250313e-16)) AS sape,
             avg(actual) AS ma, min(actual) AS mn, max(actual) AS mx, max(abs(e)) AS me
      FROM u GROUP BY 1, 2),
s AS (SELECT u.entity, u.model, sum((u.actual - g.ma) * (u.actual - g.ma)) AS sst
      FROM u JOIN g USING (entity, model) GROUP BY 1, 2)
SELECT entity, model, n,
       CASE WHEN n < 2 THEN NULL WHEN mn = mx THEN (CASE WHEN me = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sse / sst END AS r2,
       sqrt(sse / n) AS rmse, sae / n AS mae, 100 * sape / n AS mape
FROM g JOIN s USING (entity, model)
"""
