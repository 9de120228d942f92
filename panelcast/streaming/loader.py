"""Continuous loading of export rows as files land, and running daily totals.

``start_loader`` reads landing files (parquet with the raw export schema) as a
stream.  Each micro-batch is cleaned like the batch load (parse, drop
incomplete, allow-list) and reduced to the first row per key in file order.
Files may appear in any order, and a delivery may be split over batches: a row
that comes earlier in file order than the one loaded for its key replaces it,
however late it is seen.

The loaded table is a log of such decisions.  A batch reads the current rows of
the months it touches and appends only keys that are new or change; readers take
the first row of each key over all appended ones.  "First" does not depend on
the order of appending, so neither batching nor restarts can change the result.

Exactly once: progress lives in the query's checkpoint, and each batch writes
its rows into its own ``month=<yyyy-MM>/epoch=<id>`` partitions with dynamic
partition overwrite.  A batch replayed after a failure has the same id, so it
replaces its own output instead of adding to it, and it ignores its own
partitions when looking for keys already loaded.

``start_daily_totals`` reads the loaded table as a stream and sums anew each
day whose rows changed; the current totals are the latest per (entity, date).
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import cleaning as cl
from panelcast.sources.csv_files import path_exists
from panelcast.sources.tables import EMISSION_ROWS

LOADED_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("seen_at", T.TimestampNTZType()),
    T.StructField("first_seen_at", T.TimestampNTZType()),
    T.StructField("month", T.StringType()),
    T.StructField("epoch", T.LongType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_total", T.DoubleType()),
    T.StructField("epoch", T.LongType()),
])


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                   seen: str | None = None) -> DataFrame:
    """Export rows of the files landing in ``landing_dir``, as a stream.

    ``seen`` names a further timestamp column of the files: when a row could first be read.
    """
    reader = spark.readStream.schema(T.StructType(
        EMISSION_ROWS.fields + [T.StructField(c, T.TimestampNTZType()) for c in [seen] if c]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def changed_keys(rows: DataFrame) -> DataFrame:
    """The first row of each key that is new or changes what is loaded.

    ``rows`` are new rows and loaded ones, the latter flagged ``known``.  One
    shuffle brings them together and leaves few files a month.
    """
    row = F.struct(*cl.FILE_ORDER, "value", "seen_at")
    return rows.repartitionByRange("month", "country").groupBy("month", *cl.SERIES_KEY, "date").agg(
        F.min(row).alias("first"), F.min("first_seen_at").alias("first_seen_at"),
        F.min(F.when(F.col("known"), row)).alias("known"),
        F.min(F.when(F.col("known"), F.col("first_seen_at"))).alias("known_seen_at"),
    ).where("known is null or first < known or first_seen_at < known_seen_at")


class FirstRowSink:
    """``foreachBatch`` function appending each batch's new and restated keys to ``table_path``."""

    def __init__(self, allowlist: DataFrame, table_path: str, stream: str = "", seen: str | None = None):
        """``stream`` names the stream's checkpoint: several streams may load one table."""
        self.first_epoch = crc32(stream.encode()) << 31
        self.allowlist = allowlist
        self.table_path = table_path
        self.seen = seen or "landed_at"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch_id += self.first_epoch  # batches of every stream count from 0
        parsed = cl.parsed_once(batch, [F.col(self.seen).alias("seen_at")])
        listed = cl.keep_allowlisted(cl.drop_incomplete(parsed), self.allowlist)
        # The batch is read more than once (its months, then the shuffle), so
        # its parsed rows are persisted for the duration of the batch.
        new = listed.withColumns({"month": F.date_format("date", "yyyy-MM"), "first_seen_at": F.col("seen_at"), "known": F.lit(False)}).persist()
        try:
            rows = new
            if path_exists(spark, self.table_path):
                # Only the months this batch touches are read (partition pruning).
                months = [r[0] for r in new.select("month").distinct().collect()]
                loaded = spark.read.schema(LOADED_SCHEMA).parquet(self.table_path).where(
                    F.col("month").isin(months) & (F.col("epoch") != epoch_id))
                rows = new.unionByName(loaded.drop("epoch").withColumn("known", F.lit(True)))
            (changed_keys(rows).select(*cl.NATURAL_KEY, "first.*", "first_seen_at", "month", F.lit(epoch_id).cast("long").alias("epoch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "epoch").parquet(self.table_path))
        finally:
            new.unpersist()


def start_loader(spark: SparkSession, landing_dir: str, allowlist: DataFrame, table_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None, seen: str | None = None) -> StreamingQuery:
    """Start the continuous load of ``landing_dir`` into ``table_path``."""
    return (landing_stream(spark, landing_dir, max_files_per_trigger, seen).writeStream
            .foreachBatch(FirstRowSink(allowlist, table_path, checkpoint, seen))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def loaded_panel(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded table as a panel (date, entity, category, value) with ``restated``.

    A row is restated if another row of its key had been seen before it.
    """
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], "date date, entity string, category string, value double, restated boolean")
    loaded = cl.by_key(spark.read.schema(LOADED_SCHEMA).parquet(table_path), *cl.SERIES_KEY)
    rows = loaded.groupBy(*cl.SERIES_KEY, "date").agg(
        F.min(F.struct(*cl.FILE_ORDER, "value", "seen_at")).alias("first"), F.min("first_seen_at").alias("first_seen_at"))
    return rows.select("date", F.col("country").alias("entity"), F.col("sector").alias("category"),
                       F.col("first.value").alias("value"), (F.col("first_seen_at") < F.col("first.seen_at")).alias("restated"))


def changed_totals(loaded: DataFrame) -> DataFrame:
    """Totals of the days on which some row of the loaded table ``is_new``, in one shuffle."""
    first = cl.by_key(loaded, "month", "country").groupBy("month", *cl.SERIES_KEY, "date").agg(
        F.min(F.struct(*cl.FILE_ORDER, "value")).alias("first"), F.max("is_new").alias("is_new"))
    totals = first.groupBy("month", F.col("country").alias("entity"), "date").agg(
        F.sum("first.value").alias("daily_total"), F.max("is_new").alias("is_new"))
    return totals.where("is_new").select("entity", "date", "daily_total")


class TotalsSink:
    """``foreachBatch`` function that sums anew each day a batch touches, from the loaded table.

    Nothing is added up across batches, so rows that are read twice after a
    restart never count twice.
    """

    def __init__(self, table_path: str, totals_path: str):
        self.table_path = table_path
        self.totals_path = totals_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # The batch's rows are in the table too, where their epochs tell them.
        added = batch.select("month", "epoch").distinct().collect()
        loaded = batch.sparkSession.read.schema(LOADED_SCHEMA).parquet(self.table_path).where(
            F.col("month").isin([*{r["month"] for r in added}]))
        is_new = F.col("epoch").isin([*{r["epoch"] for r in added}])
        self._write(changed_totals(loaded.withColumn("is_new", is_new)), epoch_id)

    def _write(self, totals: DataFrame, epoch_id: int) -> None:
        (totals.withColumn("epoch", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.totals_path))


def start_daily_totals(spark: SparkSession, table_path: str, totals_path: str, checkpoint: str) -> StreamingQuery:
    """Maintain per-(entity, date) totals of the loaded table as rows are added to it."""
    rows = spark.readStream.schema(LOADED_SCHEMA).parquet(table_path)
    return (rows.writeStream
            .foreachBatch(TotalsSink(table_path, totals_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest total of each (entity, date)."""
    if not path_exists(spark, totals_path):
        return spark.createDataFrame([], "entity string, date date, daily_total double")
    return (spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
            .groupBy("entity", "date").agg(F.max_by("daily_total", "epoch").alias("daily_total")))
