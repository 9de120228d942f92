"""SimHash near-duplicates through an inverted index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most k bits differ in at most k of
their eight bytes, so at least 8 - k bytes agree in value and position.  The
index posts every fingerprint under each choice of 8 - k positions with the
bytes it has there: pairs that reach the guaranteed number of shared bytes meet
in a posting list, all others never do, and each meeting is verified by
counting the differing bits.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import LOWER_ASCII, fresh_name, read, with_workers
from panelcast.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TALLY_ROWS = 1 << 16
SHORT_LIST = 16


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of the word shingles of ``text``; 0 without words."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), TALLY_ROWS):
        part = hashes[start:start + TALLY_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; null counts as empty."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of_texts(text.cast("binary"))


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join all near fingerprints of each posting list (equal, adjacent keys)."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    ends = np.repeat(starts + sizes, sizes)
    left = np.flatnonzero(short)
    for step in range(1, SHORT_LIST):
        left = left[left + step < ends[left]]
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        found.append(np.stack([prints[near], prints[near + step]]))
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        # A long list is walked from neighbour to neighbour: each fingerprint is linked once.
        waiting, reached = prints[start:start + size], []
        while len(waiting) or reached:
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
            at = reached.pop()
            near = np.bitwise_count(waiting ^ at) <= max_bits
            if near.any():
                found.append(np.stack([np.full(near.sum(), at), waiting[near]]))
                reached.extend(waiting[near])
                waiting = waiting[~near]
    return found


def near_fingerprints(prints: DataFrame, col: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` bits.

    Fingerprints that are near each other end up connected, directly or
    through others that are near in turn; not every near pair gets a link of
    its own, so a dense group costs no more links than it has members.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7")

    choices = list(combinations(range(8), 8 - max_bits))
    masks = [sum(255 << 8 * position for position in choice) for choice in choices]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def link_lists(batches):
        keys, prints = [], []

        def linked():
            for pair in _links(np.concatenate(keys), np.concatenate(prints), max_bits):
                if pair.size:
                    yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in pair], ["a", "b"])

        for batch in batches:
            key, own = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(key):
                continue
            cut = int(np.searchsorted(key, key[-1]))  # the last list may go on in the next batch
            if cut or keys and keys[0][0] != key[0]:
                keys.append(key[:cut])
                prints.append(own[:cut])
                yield from linked()
                keys, prints = [], []
            keys.append(key[cut:])
            prints.append(own[cut:])
        if keys:
            yield from linked()

    posted = prints.select(F.col(col).alias("print")).distinct().select("print", F.posexplode(
        F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in signed])).alias("positions", "bytes"))
    # Lists whose keys share a hash are read as one; verification keeps them apart.
    lists = posted.select(F.xxhash64("positions", "bytes").alias("list"), "print").repartition(
        "list").sortWithinPartitions("list")
    return lists.mapInArrow(link_lists, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row: columns id, ``fingerprint``, ``component_id``.

    Rows are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the row's
    own included.  Null and empty texts have fingerprint zero and link like
    any other.  Repeated rows stay; a null id never names a component unless
    its component holds no other id.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")).checkpoint()
    smallest = _with_components(prints, F.min("id"), max_bits)
    names = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    named = smallest.select("print", "component").join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _with_components(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each distinct ``print`` with its ``component`` and the ``first`` of its rows."""
    roots = connected_components(near_fingerprints(prints, "print", max_bits), "a", "b").withColumnRenamed("node", "print")
    return prints.groupBy("print").agg(first.alias("first")).join(roots, "print", "left").withColumn(
        "component", F.coalesce("component", "print"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate component, with all its columns.

    That is the row with the smallest id; rows without an id come after all
    others, and equal ids are told apart by their texts.  So every component
    keeps exactly one row, also where ids are null or repeated.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text_key.alias("text_key"),
                       fingerprint(F.col(text_col), shingle).alias("print")).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key"))
    chosen = _with_components(rows, first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    id_name, key_name = fresh_name(docs, "kept_id"), fresh_name(docs, "kept_key")
    chosen = chosen.select(F.col("first.id").alias(id_name), F.col("first.text_key").alias(key_name))
    kept = docs.join(chosen, F.col(id_col).eqNullSafe(F.col(id_name)) & (text_key == F.col(key_name)), "left_semi")
    if rows.groupBy("id", "text_key").count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn(key_name, text_key).dropDuplicates([id_col, key_name]).drop(key_name)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, to keep one text of each."""
    return near_duplicates(read(with_workers(spark), tables_dir, "documents"))
