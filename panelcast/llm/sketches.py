"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A sketch is a few cells; each counts the digests that fall into it and holds
their exclusive-or.  Subtracting the sketches of two versions cancels what they
share.  A cell left with a single digest gives it away; taking that digest out
of its other cells frees more, until all differing digests are recovered.
Where this gets stuck, larger sketches are tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import read

PARAGRAPH_WORDS = 16
TABLES = 3
SLOT_BITS = 10
PRINT_SLOTS = 4
SLOTS = (8, 32, 128, 512)
GROUP_DIGESTS = 4
RANGES_PER_PARTITION = 16

# A line, or the next PARAGRAPH_WORDS words of a long one.
PARAGRAPH = r"[^\S\n]*+(?:[^\s]++[^\S\n]*+){1,%d}+\n?+" % PARAGRAPH_WORDS


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def numbered(keys: Column) -> Column:
    """A set with as many elements as ``keys``: each key digested with the number of equal ones before it."""
    def of_runs(keys: Column) -> Column:
        starts = F.array_compact(F.transform(keys, lambda key, i: F.when(~key.eqNullSafe(F.get(keys, i - 1)), i)))
        return _with(starts, lambda starts: F.flatten(F.transform(starts, lambda start, run: F.transform(
            F.sequence(F.lit(0), F.coalesce(F.get(starts, run + 1), F.size(keys)) - start - 1),
            lambda n: F.xxhash64(F.get(keys, start), n)))))

    return _with(F.sort_array(keys), of_runs)


def digests(text: Column) -> Column:
    """64-bit digests of the paragraphs of a text, long ones in parts; every repeat has a digest of its own."""
    return numbered(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _placed(digest: Column, slots: Column) -> Column:
    """A digest with its check value and its cells, one in each table by bits of its own."""
    return F.struct(
        digest.alias("digest"), F.xxhash64(digest).alias("check"),
        F.array(*[F.shiftrightunsigned(digest, SLOT_BITS * table).bitwiseAND(slots - 1).cast("int") + table * slots
                  for table in range(TABLES)]).alias("at"))


def _add(cell: Column, one: Column, times: Column) -> Column:
    return F.struct((cell["n"] + times).alias("n"), cell["digest"].bitwiseXOR(one["digest"]).alias("digest"),
                    cell["check"].bitwiseXOR(one["check"]).alias("check"))


def sketch(keys: Column, slots: Column) -> Column:
    """Cells of a set of digests: ``TABLES`` tables of ``slots`` cells."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("digest"), F.lit(0).cast("bigint").alias("check"))
    return _with(F.transform(keys, lambda key: _placed(key, slots)), lambda placed: F.transform(
        F.sequence(F.lit(0), slots * TABLES - 1), lambda cell: F.aggregate(
            F.filter(placed, lambda one: F.array_contains(one["at"], cell)), empty,
            lambda sums, one: _add(sums, one, F.lit(1)))))


def subtract(a: Column, b: Column) -> Column:
    """Sketch of what two sets of digests do not share."""
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["digest"].bitwiseXOR(y["digest"]).alias("digest"),
        x["check"].bitwiseXOR(y["check"]).alias("check")))


def peel(cells: Column, slots: Column, rounds: int = 12) -> Column:
    """Number of differing digests recovered, or null if some cells could not be emptied."""
    def single(cells: Column) -> Column:
        """Digests alone in a cell, each with the side it is on (1 or -1)."""
        alone = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["digest"]) == c["check"]))
        once = F.array_distinct(F.transform(alone, lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"))))
        return F.transform(once, lambda c: F.struct(c["n"].alias("n"), _placed(c["digest"], slots).alias("one")))

    def state(cells: Column, found: Column) -> Column:
        return F.struct(cells.alias("cells"), single(cells).alias("out"), found.alias("found"))

    def take(now: Column, _: Column) -> Column:
        less = F.transform(now["cells"], lambda c, i: F.aggregate(
            F.filter(now["out"], lambda o: F.array_contains(o["one"]["at"], i)), c,
            lambda left, o: _add(left, o["one"], -o["n"])))
        return F.when(F.size(now["out"]) == 0, now).otherwise(
            _with(less, lambda cells: state(cells, now["found"] + F.size(now["out"]))))

    start = _with(cells, lambda cells: state(cells, F.lit(0)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, take, lambda end: F.when(
        ~F.exists(end["cells"], lambda c: (c["n"] != 0) | (c["check"] != 0)), end["found"]))


def differing(a: Column, b: Column) -> Column:
    """Digests in one of two sets but not in both, recovered from their sketches.

    Tries the sizes of ``SLOTS`` in turn.  Sets that agree in all bits the
    largest tables look at are compared directly.
    """
    tried = F.aggregate(F.array(*map(F.lit, SLOTS)), F.lit(None).cast("int"), lambda known, slots: F.when(
        known.isNotNull(), known).otherwise(peel(subtract(sketch(a, slots), sketch(b, slots)), slots)))
    return F.coalesce(tried, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))


def likeness(a: Column, b: Column) -> Column:
    """Share of their paragraphs that two texts have in common, 0 to 1; empty texts are alike.

    Digests are dealt into groups of a few by their highest bits, so sketches
    stay small and long texts cost no more per paragraph than short ones.
    """
    both = F.size(a) + F.size(b)
    groups = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(both / (2 * GROUP_DIGESTS), F.lit(1.0))))).cast("bigint")
    def dealt(keys: Column, groups: Column) -> Column:
        return F.transform(keys, lambda key: F.struct(
            F.shiftrightunsigned(key, TABLES * SLOT_BITS).bitwiseAND(groups - 1).alias("group"), key.alias("digest")))

    def of(keys: Column, group: Column) -> Column:
        return F.filter(keys, lambda key: key["group"] == group)["digest"]

    parts = _with(groups, lambda n: F.struct(dealt(a, n).alias("a"), dealt(b, n).alias("b"), n.alias("n")))
    apart = _with(parts, lambda parts: F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), parts["n"] - 1), F.lit(0), lambda total, group: total + _with(
            F.struct(of(parts["a"], group).alias("a"), of(parts["b"], group).alias("b")), lambda g: differing(g["a"], g["b"]))))
    return F.when(both == 0, 1.0).otherwise((both - apart) / both)


def fingerprint(keys: Column) -> Column:
    """The smallest sketch of a set of digests as hexadecimal text."""
    return F.array_join(F.transform(sketch(keys, F.lit(PRINT_SLOTS)), lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["digest"]), 16, "0"))), "")


def _ranges(docs: DataFrame, order: Column, n: int) -> Column:
    """First ids of ``n`` ranges with about as many rows each, as a literal array."""
    shares = [i / n for i in range(n)]
    firsts = docs.agg(F.percentile_approx(order, shares, 10 * n), F.min(order)).first()
    return sorted({*(firsts[0] or []), *([firsts[1]] if firsts[1] is not None else [])})


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``: ``columns`` of the row with the next larger id, after the last the first.

    Ids are cut into ranges.  The first row of each range is also sent to the
    range before it, so every row finds its successor inside its own range.
    """
    order = F.coalesce(F.col(id_col), F.lit((1 << 63) - 1))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = _ranges(docs, order, RANGES_PER_PARTITION * partitions)
    if not firsts:
        return docs.withColumn("next", F.struct(*columns))
    block = max(1, int(len(firsts) ** 0.5))
    blocks = F.array(*[F.array(*map(F.lit, firsts[i:i + block])) for i in range(0, len(firsts), block)])
    upper = F.size(F.filter(blocks, lambda b: b[0] <= order)) - 1
    number = upper * block + F.size(F.filter(blocks[upper], lambda first: first <= order)) - 1
    is_first = F.array_contains(blocks[upper], order)
    before = F.pmod(number - 1, F.lit(len(firsts)))
    sent = docs.withColumn("_range", number).withColumn("_to", F.explode(F.when(
        is_first, F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("guest")),
                          F.struct(before.alias("to"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("guest"))))))
    rows = sent.select(*docs.columns, F.col("_to.to").alias("_range"), F.col("_to.guest").alias("_guest"))
    rows = rows.repartition(2 * partitions, "_range")  # comparing texts takes far longer than reading them
    following = W.partitionBy("_range").orderBy("_guest", F.coalesce(F.col(id_col), F.lit((1 << 63) - 1)), *columns)
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(following)).where("not _guest").drop("_range", "_guest")


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited version of it, and how alike they are.

    The edited version ends in the start of the next document (by id) instead
    of the text's own last quarter.  Columns: id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  A null text is an empty one; rows with a null id come
    last; rows that repeat an id follow each other in the order of their texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("keys", digests(F.col("text"))), "id", ["text", "keys"])
    n = F.char_length("text")
    replaced = F.floor(n / 4).cast("int")
    pairs = pairs.withColumn("n_chars", n.cast("bigint")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - replaced), F.substring(F.col("next.text"), F.lit(1), replaced)))
    pairs = pairs.withColumn("edited_keys", digests(F.col("edited")))
    return pairs.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("keys")).alias("fingerprint"), fingerprint(F.col("edited_keys")).alias("edited_fingerprint"),
        likeness(F.col("keys"), F.col("edited_keys")).alias("near_edited"),
        likeness(F.col("keys"), F.col("next.keys")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints that tell how much of a document a later version keeps."""
    return compare_versions(read(spark, tables_dir, "documents"))
