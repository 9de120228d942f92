"""Benchmark decontamination: a prefix-filtered join on word windows.

A document holds a window of a benchmark item only if it holds all of the
window's words, the rarest included.  So each window is filed under the word
that fewest documents use; a document meets the window only at an occurrence of
that word.  The word's place in the window and the document's length bound
where the window could lie, and the words there are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import fresh_name, read, with_workers, words

WINDOW_WORDS = 13
MIN_SHARE = 20  # contaminated from one hit word in this many
BLOCK_CHARS = 8 << 20

def _blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """The benchmark in blocks of at most ``block_chars`` characters (or one item)."""
    block, size = [], 0
    rows = items.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, words(text)))
        size += len(text)
    if block:
        yield block


def _document_frequency(docs: DataFrame, text: str, vocabulary) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs."""

    def count(batches):
        used, known = Counter(), vocabulary.value
        for batch in batches:
            for value in batch.column(0):
                used.update(known.intersection(words(value.as_py())))
        if used:
            yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.binary()), pa.array(list(used.values()), pa.int64())],
                                             ["word", "docs"])

    counts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, docs bigint")
    return {bytes(word): n for word, n in counts.groupBy("word").agg(F.sum("docs")).collect()}


def _windows(block: list[tuple], width: int, frequency: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """Windows by their rarest word: (place of that word, words, item numbers)."""
    owners = defaultdict(set)
    for number, (_, item) in enumerate(block):
        for start in range(max(1, len(item) - width + 1) if item else 0):
            owners[tuple(item[start:start + width])].add(number)
    filed = defaultdict(list)
    for window, numbers in owners.items():
        place = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i]))
        filed[window[place]].append((place, list(window), tuple(numbers)))
    return dict(filed)


def find(text: list[bytes], filed: dict[bytes, list[tuple]]) -> tuple[list[tuple[int, int]], set[int]]:
    """Spans of ``text`` that are windows, and the items they come from."""
    spans, items = [], set()
    for at in [i for i, word in enumerate(text) if word in filed]:
        for place, window, numbers in filed[text[at]]:
            start = at - place
            if start >= 0 and text[start:start + len(window)] == window:
                spans.append((start, start + len(window)))
                items.update(numbers)
    return spans, items


HITS = pa.struct([("n_words", pa.int64()),
                  ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                  ("items", pa.list_(pa.string()))])


def _search(ids: list[str | None], filed):
    """Column function that finds the filed windows in a text column."""

    @F.arrow_udf("struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            own = words(value.as_py())
            spans, found = find(own, filed.value)
            rows.append({"n_words": len(own), "spans": [{"start": a, "end": b} for a, b in sorted(set(spans))],
                         "items": [ids[i] for i in found if ids[i] is not None]})
        return pa.array(rows, HITS)

    return search


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW_WORDS,
                  min_share: int = MIN_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark windows found in each row, other columns kept.

    Adds ``n_words``, ``n_hit`` (words inside any window found), ``items`` (ids
    with such a window, as sorted strings) and ``contaminated`` (at least one
    hit word, and one in ``min_share``).  A window is ``width`` consecutive
    words of an item, or all words of a shorter one; null and empty texts have
    none.  An item without an id marks words but is not listed.  The benchmark
    is read in blocks of bounded size, each broadcast once; repeated items and
    repeated documents need no special care.
    """
    sc, text, hits = docs.sparkSession.sparkContext, F.col(text_col).cast("binary"), []
    for block in _blocks(items, item_col, item_text_col, block_chars):
        vocabulary = sc.broadcast({word for _, item in block for word in item})
        filed = sc.broadcast(_windows(block, width, _document_frequency(docs, text_col, vocabulary)))
        hits.append(_search([item for item, _ in block], filed)(text))
    hits = hits or [_search([], sc.broadcast({}))(text)]
    names = [fresh_name(docs, f"_hits_{i}") for i in range(len(hits))]
    found = docs.select("*", *[hit.alias(name) for hit, name in zip(hits, names)])
    spans = F.array_sort(F.flatten(F.array(*[F.col(name)["spans"] for name in names])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end")))
    kept = [docs[c] for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    return found.select(
        *kept, F.col(names[0])["n_words"].alias("n_words"), covered["n"].alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(name)["items"] for name in names])))).alias("items"),
    ).withColumn("contaminated", F.expr(f"n_hit > 0 and {min_share} * n_hit >= n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, so that training leaves them out."""
    with_workers(spark)
    found = contamination(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat the benchmark."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return contamination(rows, items).where("not contaminated").select("row.*")
