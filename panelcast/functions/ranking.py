"""Ranks over whole tables that no single task has to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 200
PREFIX_BYTES = 7


def text_order(text: Column) -> Column:
    """A number that rises with the text in code-point order: its first bytes."""
    return F.conv(F.rpad(F.substring(F.hex(text), 1, 2 * PREFIX_BYTES), 2 * PREFIX_BYTES, "0"), 16, 10).cast("bigint")


def with_rank(rows: DataFrame, name: str, order: Column, bucket_by: Column, within: Sequence[str] = (),
              running: Column | None = None) -> DataFrame:
    """``rows`` with their rank by ``order`` as column ``name``; ties share a rank and leave gaps.

    Rows are dealt into buckets by ``bucket_by``, a number that never falls as
    ``order`` goes on and is equal for equal rows.  Each bucket is ranked by
    itself and starts after the number of rows in the buckets before it, so
    ties never lie across a border.  ``within`` restarts the ranks for each value.
    With ``running``, column ``running`` sums that amount over all rows of the same rank or a smaller one.
    """
    amount = F.lit(0.0) if running is None else running
    shares = F.array(*[F.lit(i / BUCKETS) for i in range(1, BUCKETS)])
    borders = rows.select(F.percentile_approx(bucket_by, shares, F.lit(20 * BUCKETS))).first()[0] or []
    below = F.array_compact(F.array(*[F.when(F.col("_by") > border, 1) for border in sorted(set(borders))], F.lit(0)))
    dealt = rows.withColumn("_by", bucket_by).withColumn("_bucket", F.size(below)).drop("_by")
    sizes = dealt.groupBy("_bucket", *within).agg(F.count("*").alias("_rows"), F.sum(amount).alias("_amount"))
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", *within, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                          F.coalesce(F.sum("_amount").over(earlier), F.lit(0.0)).alias("_amount_before"))
    ordered = Window.partitionBy("_bucket", *within).orderBy(order)
    placed = dealt.withColumn("_place", F.rank().over(ordered)).withColumn("_upto", F.sum(amount).over(ordered))
    return placed.join(F.broadcast(starts), ["_bucket", *within]).select(
        *rows.columns, (F.col("_place") + F.col("_before")).cast("int").alias(name),
        *([] if running is None else [(F.col("_upto") + F.col("_amount_before")).alias("running")]))
