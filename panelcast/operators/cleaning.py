"""Raw export rows to a valid daily panel.

The order of the steps matters and is fixed: parse, drop incomplete rows, keep
allow-listed entities, then keep the first row per (date, country, sector) in
file order (landed_at, source, row_no).

Scale notes
-----------
* Parsing and the completeness test are narrow expressions in one codegen
  stage next to the scan.
* The allow-list check is a semi/outer join against the de-duplicated list;
  Spark broadcasts it when its measured size is under the broadcast threshold
  and shuffles both sides otherwise, so no size is assumed.
* "First row per key" is an aggregate, ``min(struct(landed_at, source,
  row_no, ...))``, not a window.  Few rows share a key, so rows are shuffled
  before they are grouped (:func:`by_key`): grouping them next to the scan
  would hold a whole input split in memory and collapse little of it.
* That shuffle keeps all days of a country and sector in one task, as many as
  the calendar has.  Equal names then lie side by side and compress well, here
  and wherever the result is stored or shuffled again.
* Rows without a key, of which there can be many, are spread over the tasks.
* Audits are counts built from aggregates that were reduced before they meet
  (deliveries, keys), never a join of all rows against all rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parsing import (
    finite_or_null,
    parse_day_first_date,
    parse_finite_number,
    parse_number_text,
)

ROW_ID = ["source", "landed_at", "row_no"]
FILE_ORDER = ["landed_at", "source", "row_no"]
NATURAL_KEY = ["date", "country", "sector"]
SERIES_KEY = ["country", "sector"]
MAX_KEY_LENGTH = 50

# Raw sheet headers (stripped and lower-cased) and the panel name each maps to.
HEADER_NAMES = {
    "country": "entity",
    "date": "date",
    "sector": "category",
    "mtco2_per_day": "value",
    "mtco2 per day": "value",
}


def normalize_columns(raw: DataFrame, header_names: dict[str, str] | None = None,
                      keep_id: Iterable[str] = ROW_ID) -> DataFrame:
    """Rename raw headers to panel names, keep the four panel columns as text.

    Headers are stripped and lower-cased before the lookup.  Identity columns
    in ``keep_id`` are carried along unchanged.
    """
    names = header_names or HEADER_NAMES
    keep_id = [c for c in keep_id if c in raw.columns]
    picked: dict[str, Column] = {}
    for column in raw.columns:
        target = names.get(column.strip().lower())
        if target and target not in picked:
            picked[target] = F.col(f"`{column}`").cast("string").alias(target)
    missing = [c for c in ("date", "entity", "category", "value") if c not in picked]
    if missing:
        raise ValueError(f"raw rows lack the columns for {missing}")
    return raw.select(*keep_id, picked["date"], picked["entity"], picked["category"], picked["value"])


def parse_dates(raw: DataFrame, column: str = "date") -> DataFrame:
    """Each raw row's date text beside the parsed day-first date."""
    return raw.select(*ROW_ID, F.col(column).alias("raw_date"),
                      parse_day_first_date(column).alias("date"))


def coerce_values(raw: DataFrame, column: str = "mtco2_per_day") -> DataFrame:
    """Each raw row's measure text beside the parsed finite number."""
    return raw.select(*ROW_ID, F.col(column).alias("raw_value"),
                      parse_finite_number(column).alias("value"))


def parsed_once(raw: DataFrame, extra: list[Column] | None = None, with_id: bool = True) -> DataFrame:
    """Parse date and value text once per row.

    The regexes are evaluated in one projection, then passed through a
    one-row generator: Catalyst pushes filters below plain projections by
    substituting the expressions, which would run every regex again for each
    predicate on the parsed columns; it cannot push them below a generator.
    """
    ids = ROW_ID if with_id else []
    typed = raw.select(
        *ids,
        parse_day_first_date("date").alias("date"),
        "country",
        "sector",
        parse_number_text("mtco2_per_day").alias("_number"),
        *(extra or []),
    )
    once = typed.select(F.inline(F.array(F.struct(*[F.col(c) for c in typed.columns]))))
    base = [*ids, "date", "country", "sector"]
    extras = typed.columns[len(base) + 1:]
    return once.select(*base, finite_or_null("_number").alias("value"), *extras)


def parse_rows(raw: DataFrame, with_id: bool = True) -> DataFrame:
    """Typed raw rows: parsed date and value; country and sector as read.

    Without ``with_id`` the row identity (source, landed_at, row_no) is left
    out, so jobs that do not need it neither read nor shuffle it.
    """
    return parsed_once(raw.select("source", "landed_at", "row_no", "country", "date", "sector", "mtco2_per_day")
                       if with_id else raw.select("country", "date", "sector", "mtco2_per_day"), with_id=with_id)


def is_complete() -> Column:
    return (F.col("date").isNotNull() & F.col("country").isNotNull()
            & F.col("sector").isNotNull() & F.col("value").isNotNull())


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Rows whose date, country, sector and value are all present."""
    return parsed.where(is_complete())


def listed_names(allowlist: DataFrame, column: str = "country") -> DataFrame:
    """Distinct non-null allow-listed names, as column ``_listed``."""
    return (allowlist.select(F.col(column).alias("_listed"))
            .where(F.col("_listed").isNotNull()).distinct())


def keep_allowlisted(rows: DataFrame, allowlist: DataFrame, column: str = "country") -> DataFrame:
    """Rows whose ``column`` equals an allow-listed name exactly.

    Case, white space and Unicode form all count; a name listed twice keeps a
    row once (semi join); NULL never matches.
    """
    names = listed_names(allowlist)
    return rows.join(names, rows[column] == names["_listed"], "left_semi")


def by_key(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` shuffled by ``columns`` into as many partitions as the session's shuffles have.

    The number is given, so small partitions are not merged: what a task
    groups afterwards stays small.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def dedupe_first(rows: DataFrame, key: Iterable[str] = NATURAL_KEY,
                 order: Iterable[str] = FILE_ORDER, carry: Iterable[str] = ("value",)) -> DataFrame:
    """One row per ``key``: the first by ``order``, whatever later rows hold.

    Columns: the key, then ``carry``, then ``order``.
    """
    key, order, carry = list(key), list(order), list(carry)
    first = F.min(F.struct(*order, *carry)).alias("_first")
    near = SERIES_KEY if set(SERIES_KEY) <= set(key) else key
    return (by_key(rows.select(*{c: None for c in key + order + carry}), *near).groupBy(*[*near, *[c for c in key if c not in near]]).agg(first)
            .select(*key, *[F.col(f"_first.{c}").alias(c) for c in carry + order]))


def clean_rows(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Kept rows with provenance: date, country, sector, value, source, landed_at, row_no."""
    parsed = parse_rows(raw)
    listed = keep_allowlisted(drop_incomplete(parsed), allowlist)
    kept = dedupe_first(listed)
    return kept.select(*NATURAL_KEY, "value", "source", "landed_at", "row_no")


def clean_panel(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Raw export rows to the valid panel (date, entity, category, value)."""
    kept = clean_rows(raw, allowlist)
    return kept.select("date", F.col("country").alias("entity"),
                       F.col("sector").alias("category"), "value")


def classify_rows(raw: DataFrame, allowlist: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parsed rows flagged ``complete`` and ``listed`` (listed only if complete).

    With ``keep_text`` the raw date and value text ride along as
    ``raw_date`` and ``raw_value``.
    """
    text = [F.col("date").alias("raw_date"), F.col("mtco2_per_day").alias("raw_value")] if keep_text else []
    parsed = parsed_once(raw, text)
    parsed = parsed.withColumn("complete", is_complete())
    names = listed_names(allowlist)
    joined = parsed.join(names, parsed["country"] == names["_listed"], "left")
    return joined.select(
        *parsed.columns,
        (F.col("complete") & F.col("_listed").isNotNull()).alias("listed"),
    )


def check_constraints(candidate: DataFrame, key: Iterable[str] = NATURAL_KEY,
                      value: str = "value", max_key_length: int = MAX_KEY_LENGTH) -> DataFrame:
    """Violations of the fact table's constraints, one row per rule.

    Rules: null_date, null_country, null_sector, null_value, key_too_long
    (country or sector longer than ``max_key_length``) and duplicate_key (rows
    beyond the first of a fully non-null key).  Columns: rule, violations, ok.
    """
    date_c, entity_c, category_c = list(key)
    keyed = F.col(date_c).isNotNull() & F.col(entity_c).isNotNull() & F.col(category_c).isNotNull()
    rows = candidate.select(
        entity_c, category_c, date_c, F.when(~keyed, F.spark_partition_id()).alias("_part"),
        F.col(value).isNull().alias("_no_value"))
    groups = [entity_c, category_c, date_c, "_part"]
    too_long = (F.length(entity_c) > max_key_length) | (F.length(category_c) > max_key_length)
    per_key = by_key(rows, entity_c, category_c, "_part").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_no_value").alias("null_value"))
    totals = per_key.agg(
        F.sum(F.when(F.col(date_c).isNull(), F.col("n")).otherwise(0)).alias("null_date"),
        F.sum(F.when(F.col(entity_c).isNull(), F.col("n")).otherwise(0)).alias("null_country"),
        F.sum(F.when(F.col(category_c).isNull(), F.col("n")).otherwise(0)).alias("null_sector"),
        F.sum("null_value").alias("null_value"),
        F.sum(F.when(too_long, F.col("n")).otherwise(0)).alias("key_too_long"),
        F.sum(F.when(keyed, F.col("n") - 1).otherwise(0)).alias("duplicate_key"),
    )
    rules = ["null_date", "null_country", "null_sector", "null_value", "key_too_long", "duplicate_key"]
    rows = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
        for r in rules
    ])).alias("r")
    return totals.select(rows).select("r.rule", "r.violations", (F.col("r.violations") == 0).alias("ok"))


def rejected_rows(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Every raw row the load does not keep, with the first reason it failed.

    Reasons in order: incomplete, not_listed, duplicate.  Exact copies of a
    kept row are duplicates too, so the rows not listed here are exactly the
    loaded rows.  Columns: source, landed_at, row_no, reason.
    """
    return rejections(classify_rows(raw, allowlist))


# Columns that a quarantined row keeps as they were read.
RAW_TEXT = ["country", "sector", "raw_date", "raw_value"]


def rejections(classified: DataFrame, carried: Iterable[str] = ()) -> DataFrame:
    """The rejected ones of :func:`classify_rows`, with their reason and the ``carried`` columns.

    Incomplete and unlisted rows are taken as they are.  Only listed rows
    meet the first rows of their keys: at most one per key, so the join never
    multiplies rows and a hot key can be split.  Keys with a single row have
    nothing to reject and are left out before the join.
    """
    carried = list(carried)
    listed = classified.where(F.col("listed"))
    dropped = classified.where(~F.col("listed")).select(
        *ROW_ID, *carried, F.when(F.col("complete"), "not_listed").otherwise("incomplete").alias("reason"))
    repeated = (listed.groupBy(*NATURAL_KEY).agg(F.min(F.struct(*FILE_ORDER)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1))
    kept = repeated.select(*NATURAL_KEY, *[F.col(f"_first.{c}").alias(f"_k_{c}") for c in ROW_ID])
    joined = listed.select(*{c: None for c in [*ROW_ID, *NATURAL_KEY, *carried]}).join(kept, on=NATURAL_KEY)
    is_kept_id = ((F.col("source") == F.col("_k_source")) & (F.col("landed_at") == F.col("_k_landed_at"))
                  & (F.col("row_no") == F.col("_k_row_no")))
    later = joined.where(~is_kept_id).select(*ROW_ID, *carried, F.lit("duplicate").alias("reason"))
    # Exact copies of the kept row: all but one are duplicates.  They are
    # counted with a partial aggregate, so a large group of copies is never
    # gathered whole.
    copies = (joined.where(is_kept_id).groupBy(*ROW_ID, *carried).count()
              .where(F.col("count") > 1)
              .select(*ROW_ID, *carried,
                      F.explode(F.array_repeat(F.lit("duplicate"), (F.col("count") - 1).cast("int")))
                      .alias("reason")))
    return dropped.unionByName(later).unionByName(copies)


def load_audit_by_file(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Per delivery (source, landed_at): rows read, incomplete, not listed, duplicate, loaded.

    A delivery's loaded rows are the keys whose first row it holds; its
    duplicates are its listed rows minus those.  Deliveries are counted next
    to the scan; only listed rows are shuffled, to find the first of each key.
    """
    classified = classify_rows(raw, allowlist)
    complete, listed = F.col("complete"), F.col("listed")
    delivery = ["source", "landed_at"]
    counts = classified.groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~complete).alias("rows_incomplete"),
        F.count_if(complete & ~listed).alias("rows_not_listed"),
        F.count_if(listed).alias("_rows_listed"))
    loaded = dedupe_first(classified.where(listed), carry=()).groupBy(*delivery).agg(F.count(F.lit(1)).alias("rows_loaded"))
    both = counts.unionByName(loaded, allowMissingColumns=True).groupBy(*delivery).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows_read", "rows_incomplete", "rows_not_listed", "_rows_listed", "rows_loaded")])
    return both.select(
        *delivery, "rows_read", "rows_incomplete", "rows_not_listed",
        (F.col("_rows_listed") - F.col("rows_loaded")).alias("rows_duplicate"), "rows_loaded",
    )


def load_groups(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """One pass over the raw rows that yields both the kept rows and the load counts.

    Listed rows are grouped by their key, keeping the first value in file
    order and the number of rows; incomplete and unlisted rows collapse into
    a group per class and input split (their key columns are NULL), so the mass
    of rejected rows never meets in one task.  Columns: class, date, country,
    sector, rows, value.
    """
    classified = classify_rows(raw, allowlist)
    listed = F.col("listed")
    label = F.when(~F.col("complete"), "incomplete").when(~listed, "not_listed").otherwise("listed")
    rows = classified.select(
        label.alias("class"), F.when(~listed, F.spark_partition_id()).alias("_part"),
        *[F.when(listed, F.col(c)).alias(c) for c in (*NATURAL_KEY, *FILE_ORDER, "value")])
    groups = [*SERIES_KEY, "date", "class", "_part"]
    grouped = by_key(rows, *SERIES_KEY, "_part").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct(*FILE_ORDER, "value")).alias("_first"))
    return grouped.select("class", *NATURAL_KEY, "rows", "_first.value")


def audit_from_groups(groups: DataFrame) -> DataFrame:
    """The one-row load audit from :func:`load_groups` output."""
    cls = F.col("class")
    listed = cls == "listed"
    return groups.agg(
        F.sum("rows").cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(cls == "incomplete", F.col("rows"))), F.lit(0)).cast("long").alias("rows_incomplete"),
        F.coalesce(F.sum(F.when(cls == "not_listed", F.col("rows"))), F.lit(0)).cast("long").alias("rows_not_listed"),
        F.coalesce(F.sum(F.when(listed, F.col("rows") - 1)), F.lit(0)).cast("long").alias("rows_duplicate"),
        F.count_if(listed).cast("long").alias("rows_loaded"),
        F.count_distinct(F.when(listed, F.col("country"))).alias("entities"),
        F.count_distinct(F.when(listed, F.col("date"))).alias("days"),
    )


def approx_load_audit(raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Exact count of complete rows and HyperLogLog++ estimates of distinct keys, entities, days."""
    complete = drop_incomplete(parse_rows(raw, with_id=False))
    key = F.concat_ws("\u0001", F.col("date").cast("string"), "country", "sector")
    return complete.agg(
        F.count(F.lit(1)).alias("rows_complete"),
        F.approx_count_distinct(key, relative_error).cast("double").alias("keys_est"),
        F.approx_count_distinct("country", relative_error).cast("double").alias("entities_est"),
        F.approx_count_distinct("date", relative_error).cast("double").alias("days_est"),
    )


SKETCH_BITS = 14  # a standard error below 1%


def delivery_sketches(raw: DataFrame) -> DataFrame:
    """A summary of each delivery (source, landed_at) that further ones can be added to.

    ``rows`` counts its complete rows; ``keys``, ``entities`` and ``days`` are
    sketches of the distinct values among them.
    """
    parsed = parse_rows(raw)
    key = F.when(is_complete(), F.concat_ws("\u0001", F.col("date").cast("string"), "country", "sector"))
    return parsed.groupBy("source", "landed_at").agg(
        F.count_if(is_complete()).alias("rows"), F.hll_sketch_agg(key, SKETCH_BITS).alias("keys"),
        F.hll_sketch_agg(F.when(is_complete(), F.col("country")), SKETCH_BITS).alias("entities"),
        F.hll_sketch_agg(F.when(is_complete(), F.unix_date("date")), SKETCH_BITS).alias("days"))


def running_audit(sketches: DataFrame) -> DataFrame:
    """After each delivery, by landed_at and source: complete rows and estimated distinct values so far.

    Works on :func:`delivery_sketches`, one small row per delivery.
    """
    so_far = Window.orderBy("landed_at", "source").rowsBetween(Window.unboundedPreceding, 0)
    return sketches.select(
        "source", "landed_at", F.sum("rows").over(so_far).alias("rows_complete"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).cast("double").alias(f"{c}_est") for c in ("keys", "entities", "days")])


def revision_summary(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """How much later export rows restate keys already delivered, per entity and sector.

    Among complete, allow-listed rows: ``keys`` distinct (date, country,
    sector); ``later_rows`` rows beyond the first of their key (file order);
    ``revised_keys`` keys whose later rows carry a different value;
    ``mean_abs_revision`` and ``max_abs_revision`` the absolute differences of
    later rows from the kept first value (NULL without later rows).  This is
    what the first-row-wins load discards.

    The first value per key comes from the map-side reduced first-row
    aggregate; joining it back (one row per key on the right) and reducing
    per key again keeps a hot key from being gathered in one task.
    """
    listed = classify_rows(raw, allowlist).where(F.col("listed"))
    first = dedupe_first(listed.select(*NATURAL_KEY, "value", *ROW_ID)).select(
        *NATURAL_KEY, F.col("value").alias("_first_value"))
    diff = F.abs(F.col("value") - F.col("_first_value"))
    per_key = (listed.join(first, on=NATURAL_KEY, how="inner")
               .groupBy(*NATURAL_KEY)
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum(diff).alias("_sum"), F.max(diff).alias("_max")))
    later = F.sum(F.col("_rows") - 1)
    return per_key.groupBy(F.col("country").alias("entity"), F.col("sector").alias("category")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_max") > 0).alias("revised_keys"),
        later.cast("long").alias("later_rows"),
        F.when(later > 0, F.sum("_sum") / later).alias("mean_abs_revision"),
        F.when(later > 0, F.max("_max")).alias("max_abs_revision"),
    )


def delivery_latency(raw: DataFrame) -> DataFrame:
    """Per delivery (source, landed_at): rows, dated rows, the oldest and newest day held,
    and how many days after each of them the file landed.

    Days are parsed like the load; rows without a parseable date count in
    ``rows`` only.  One aggregate per delivery, reduced on the map side.
    """
    parsed = parsed_once(raw.select("source", "landed_at", "row_no", "country", "date", "sector", "mtco2_per_day"))
    landed_day = F.to_date("landed_at")
    per = parsed.groupBy("source", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("date").alias("dated_rows"),
        F.min("date").alias("oldest_day"),
        F.max("date").alias("newest_day"),
    )
    return per.select(
        "source", "landed_at", "rows", "dated_rows", "oldest_day", "newest_day",
        F.datediff(landed_day, F.col("newest_day")).alias("days_after_newest"),
        F.datediff(landed_day, F.col("oldest_day")).alias("days_after_oldest"),
    )
