"""A fact table that keeps every past state.

Each load adds one folder of cleaned rows below the table's path and changes
nothing that is there.  Spark marks a folder as finished when its last file is
in place, and readers pass over folders without that mark: a load that breaks
off leaves the previous state as it was, and is simply run again.

The table holds candidates, not decisions.  Which row a key had at some moment
is the first in file order among those seen until then, so neither the split
into loads nor a load that ran twice can change any state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import cleaning as cl
from panelcast.plans.load import PARSED_CTE
from panelcast.session import run_dir
from panelcast.sources.tables import delivery_rows, entity_allowlist

CANDIDATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("seen_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("value", T.DoubleType()),
])


def add_deliveries(deliveries: DataFrame, allowlist: DataFrame, table_path: str) -> None:
    """Clean delivery rows and add them to the table; readers see all of them or none.

    Only the delivery is read, so a load costs the same however large the
    table has grown.  One row per key and time of sight is stored.
    """
    parsed = cl.parsed_once(deliveries, [F.col("seen_at")])
    listed = cl.keep_allowlisted(cl.drop_incomplete(parsed), allowlist)
    first = cl.dedupe_first(listed, key=[*cl.NATURAL_KEY, "seen_at"])
    (first.select(*CANDIDATES.names).sortWithinPartitions("date", "country", "sector")
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(f"{table_path.rstrip('/')}/load-{uuid.uuid4().hex}"))


def _candidates(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all finished loads."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/load-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [mark.getPath().getParent().toString() for mark in found or []]
    return spark.read.schema(CANDIDATES).parquet(*folders) if folders else spark.createDataFrame([], CANDIDATES)


def panel_at(spark: SparkSession, table_path: str, moment: dt.datetime | None = None) -> DataFrame:
    """The panel (date, entity, category, value) as it stood at ``moment``; by default the latest state."""
    rows = _candidates(spark, table_path)
    if moment is not None:
        rows = rows.where(F.col("seen_at") <= F.lit(moment).cast("timestamp_ntz"))
    return cl.dedupe_first(rows).select("date", F.col("country").alias("entity"), F.col("sector").alias("category"), "value")


def value_periods(spark: SparkSession, table_path: str) -> DataFrame:
    """Every value a key has had, with the time from which and until which it held.

    ``valid_to`` is null while the value still holds.  Rows seen at the same
    time take effect together; a new first row with an equal value starts no
    new period.
    """
    # Rows seen at the same time are peers in this window: each sees the first of them all.
    seen = Window.partitionBy(*cl.NATURAL_KEY).orderBy("seen_at")
    states = _candidates(spark, table_path).select(
        *cl.NATURAL_KEY, "seen_at", F.min(F.struct(*cl.FILE_ORDER, "value")).over(seen)["value"].alias("value"))
    before = F.lag("value").over(seen)
    starts = states.withColumn("before", before).where("before is null or before <> value")
    return starts.select("date", F.col("country").alias("entity"), F.col("sector").alias("category"), "value",
                         F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(seen).alias("valid_to"))


def versioned_fact_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the deliveries into a table with history and return every key's periods."""
    path = table_path or f"{run_dir(spark, 'versioned_fact_table')}/daily_emissions"
    add_deliveries(delivery_rows(spark, tables_dir), entity_allowlist(spark, tables_dir), path)
    return value_periods(spark, path)


VERSIONED_FACT_TABLE_SQL = "WITH " + PARSED_CTE.replace("FROM emission_rows", "FROM delivery_rows").replace(
    "SELECT source, landed_at, row_no,", "SELECT source, landed_at, seen_at, row_no,") + """,
w AS (SELECT DISTINCT pdate, country, sector, seen_at,
             arg_min(value, rn) OVER (PARTITION BY pdate, country, sector ORDER BY seen_at) AS value FROM k),
b AS (SELECT *, lag(value) OVER (PARTITION BY pdate, country, sector ORDER BY seen_at) AS before FROM w)
SELECT pdate AS date, country AS entity, sector AS category, value, seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY pdate, country, sector ORDER BY seen_at) AS valid_to
FROM b WHERE before IS NULL OR before <> value
"""
