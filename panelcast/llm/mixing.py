"""Mixing sources to target weights, with an exact cut in every source.

Every document gets a hash-random key.  Within each source the keys order the
documents, and the mix takes them in that order until the source's budget of
words is used up, starting over for a second epoch where the budget is larger
than the source.  The cut is found without sorting a source in one task: words
are first summed per range of keys, which tells the range the cut lies in, and
only that range is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import fresh_name, read

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
SEED = 7
KEY_RANGE_BITS = 10
MAX_BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: adds ``target`` to ``source``, ``source_size``.

    Sources in code-point order, null last, get the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source; what a capped source leaves is shared by the others.
    """
    everything, by_name = W.partitionBy(), W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most))).withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
    # Sources fill up in the order of cap per weight, as the level of words per weight rises.
    rising = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("cap").over(rising.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("full", F.col("cap") / F.col("weight") <= (F.col("total") - full_before) / weight_left)
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))) / F.sum(
        F.when(~F.col("full"), F.col("weight"))).over(everything)
    return rows.withColumn("level", level).select(
        "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def _beside(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on equal keys, null being equal to null."""
    right = right.select([F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns])
    match = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(right, match, how).drop(*[f"_{key}" for key in keys])


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes).

    ``taken`` counts repeats: a document taken once whole and once in part has
    more than its size.  A null source is a source of its own; null and empty
    texts have no words to take.  Rows with the same id share one key, so where
    the cut falls on them they share the words left.  Columns of these names
    in ``docs`` are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.select(F.col(source_col).alias("source"), key.alias("key"), word_count(F.col(text_col)).alias("size"))
    sized = sized.withColumn("range", F.shiftright("key", 64 - KEY_RANGE_BITS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    sources = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("bigint")
    sources = sources.withColumn("epochs", F.coalesce(F.expr("try_divide(round(target), source_size)"), F.lit(0)).cast("bigint"))
    sources = sources.withColumn("rest", budget - F.col("epochs") * F.col("source_size"))

    def cut(rows: DataFrame, by: str) -> DataFrame:
        """The row of each source in which the words left of its budget run out."""
        upto = F.sum("words").over(W.partitionBy("source").orderBy(by))
        return rows.withColumn("before", upto - F.col("words")).where(
            "before <= rest and rest < before + words").withColumn("rest", F.col("rest") - F.col("before")).drop("before", "words")

    in_range = cut(_beside(ranges, sources.select("source", "rest"), "source"), "range")
    there = _beside(sized, in_range, "source", "range")
    at_key = cut(there.groupBy("source", "key", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("rows")), "key")
    at_key = at_key.select("source", F.col("key").alias("cut_key"), F.expr("rest div rows").alias("cut_words"))
    plan = _beside(sources, at_key, "source", how="left").select(
        F.col("source").alias("_source"), "source_size", "target", "epochs", "cut_key", "cut_words").checkpoint()
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)

    name = fresh_name(docs, "_size")
    kept = docs.select(*[c for c in docs.columns if c not in ("size", "source_size", "target", "taken")],
                       word_count(F.col(text_col)).alias(name))
    more = F.when(key < F.col("cut_key"), F.col(name)).when(key == F.col("cut_key"), F.least(name, "cut_words")).otherwise(0)
    return kept.join(plan, kept[source_col].eqNullSafe(plan["_source"])).select(
        *[kept[c] for c in kept.columns if c != name], F.col(name).alias("size"), "source_size", "target",
        (F.col("epochs") * F.col(name) + more).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document once per epoch it is in, cut where a budget ends.

    Keeps the columns of ``docs``; a cut text ends after the last word taken.
    Documents without words carry nothing to weigh and are left out.
    """
    rows = mix(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"))
    copies = rows.where("taken > 0").withColumn("words", F.explode(F.expr(
        "transform(sequence(0, cast((taken - 1) div size as int)), i -> least(size, taken - i * size))")))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(cut)
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(F.col("words") < F.col("size"), length).otherwise(F.col("row.n_chars")))
    return copies.select(row.alias("row")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
