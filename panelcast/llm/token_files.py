"""Token-id files: Parquet list columns that training jobs read selectively.

Each row holds one document's ids with its metadata in columns of their own,
so a reader of lengths or ids touches only those pages.  Ids are dictionary
encoded (two bytes each for vocabularies under 65,536), row groups have a fixed
size, and Parquet's page index lets a reader skip to the documents it wants.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelcast.llm.common import read, with_workers
from panelcast.session import run_dir

END_ID = 2
SPACE = "\u0120"  # how a byte-level vocabulary writes a leading space
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 1 << 20
BATCH_BYTES = 12 << 20
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 20_000  # the library keeps over 100 bytes for every token of a call
MARKS = ",.;:!?"
RANGE_BITS = 33  # rows of one partition are numbered in the lower bits
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"


def _gather(data: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``data``, which has ``counts`` items each, in the order of ``codes``, and where each ends."""
    starts, lengths = np.cumsum(counts) - counts, counts[codes]
    ends = np.cumsum(lengths)
    return data[np.repeat(starts[codes] - ends + lengths, lengths) + np.arange(ends[-1])], ends


class Encoder:
    """Token ids of whole batches of texts; a piece that texts repeat is encoded once.

    A byte-level tokenizer starts a new word at a space, unless that space
    stands inside a longer run of white space.  Texts are therefore split at
    spaces, and only texts with such runs are encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.marks = self._each(list(MARKS))
        self._forget()

    def _forget(self) -> None:
        # Words met so far, how many ids each has, and the ids one after the other.
        self.known, self.counts, self.data = pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int32)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts one after the other, and how many each has."""
        ids = [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _learn(self, words: pa.Array) -> None:
        """Add words to the known ones, encoded with a space before each.

        Plain ones go through the tokenizer many at a time, as one text.
        """
        plain = pc.invert(pc.match_substring_regex(words, rf"\A(?:{WHITE}|\z)|{WHITE}\z"))
        joinable, others = words.filter(plain), words.filter(pc.invert(plain))
        parts = []
        for start in range(0, len(joinable), WORDS_AT_ONCE):
            part = joinable.slice(start, WORDS_AT_ONCE)
            ids, _ = self._each([" " + " ".join(part.to_pylist())])
            starts = np.flatnonzero(self.after_space[ids])
            if len(starts) != len(part):
                raise ValueError("the tokenizer does not start a word at every space")
            parts.append((ids, np.diff(starts, append=len(ids))))
        parts.append(self._each([" " + other for other in others.to_pylist()]))
        data, counts = zip((self.data, self.counts), *parts)
        self.known = pa.concat_arrays([self.known, joinable, others])
        self.data, self.counts = np.concatenate(data), np.concatenate(counts)

    def _after_spaces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_each``, with a space before every piece; a mark behind a letter is a token of its own."""
        marked = pc.match_substring_regex(pieces, rf"\pL[{MARKS}]\z")
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(pieces, 0, -1), pieces)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        self._learn(stems.filter(pc.is_null(pc.index_in(stems, self.known))).unique())
        mark = pc.index_in(pc.utf8_slice_codeunits(pieces, -1), pa.array(list(MARKS))).fill_null(0).to_numpy()
        n = len(self.counts)
        parts = np.stack([pc.index_in(stems, self.known).to_numpy(),
                          np.where(marked.to_numpy(zero_copy_only=False), n + mark, n + len(MARKS))], axis=1)
        data, ends = _gather(np.concatenate([self.data, self.marks[0]]), np.concatenate([self.counts, self.marks[1], [0]]), parts.ravel())
        return data, np.diff(ends[1::2], prepend=0)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and where each text ends among them."""
        split = pc.split_pattern(texts, " ")
        first, values = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py(), split.flatten()
        coded = values.dictionary_encode()
        pieces, codes = coded.dictionary, coded.indices.to_numpy().copy()
        opens, closes = (pc.match_substring_regex(pieces, pattern).to_numpy(zero_copy_only=False)
                         for pattern in (rf"\A(?:{WHITE}|\z)", rf"(?:\A|{WHITE})\z"))
        inside = opens[codes] & np.concatenate([[False], closes[codes[:-1]]])
        inside[first] = False
        whole = np.unique(np.searchsorted(first, np.flatnonzero(inside), "right") - 1)

        begins = values.take(pa.array(first)).dictionary_encode()
        parts = [self._after_spaces(pieces), self._each(begins.dictionary.to_pylist()),
                 self._each(texts.take(pa.array(whole)).to_pylist()), (np.array([end_id], np.int32), np.ones(1, np.int64))]
        data, counts = map(np.concatenate, zip(*parts))

        # Each text becomes a row of references into ``data``: its pieces, or itself, then the end.
        codes[first] = len(pieces) + begins.indices.to_numpy()
        codes[first[whole]] = len(pieces) + len(begins.dictionary) + np.arange(len(whole))
        sizes = np.diff(first, append=len(codes))
        if len(whole):
            skipped = np.zeros(len(first), bool)
            skipped[whole] = True
            kept = ~np.repeat(skipped, sizes)
            kept[first] = True
            codes, sizes = codes[kept], np.where(skipped, 1, sizes)
        ids, ends = _gather(data, counts, np.insert(codes, np.cumsum(sizes), len(counts) - 1))
        return ids, ends[np.cumsum(sizes + 1) - 1]


def batches(texts: pa.Array, most: int = BATCH_BYTES):
    """Slices of ``texts`` of at most ``most`` bytes, or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, end - start)
        start = end


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The tokenizer of this worker."""
    return Encoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, keep: tuple[str, ...] = ()) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    Columns: the id, ``place`` (rank of the file's id range, then of the row in
    it) and ``ids``, plus the columns named in ``keep``.  ``end_id`` closes every
    document, so a null or empty text gives that id alone.  Rows with a null id
    come first; repeated rows are written each time they occur.
    """

    @F.arrow_udf("array<int>")
    def token_ids(text: pa.Array) -> pa.Array:
        ids, ends = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for part in batches(text):
            own, upto = encoder(tokenizer_path).encode(part, end_id)
            ids.append(own)
            ends.append(ends[-1][-1] + upto)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(ids)))

    rows = docs.select(F.col(id_col), *keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    ordered = rows.repartitionByRange(id_col).sortWithinPartitions(id_col)
    encoded = ordered.select(id_col, *keep, F.monotonically_increasing_id().alias("place"), token_ids("_text").alias("ids"))
    (encoded.write.option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Where each document's ids lie in the whole stream, and a checksum of them.

    ``start`` counts the ids of all documents before it: a running sum inside
    each file's id range plus the totals of the ranges before.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids_crc32: bigint>")
    def checksum(ids: pa.Array) -> pa.Array:
        data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
        ends = ids.offsets.to_numpy()
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return pa.StructArray.from_arrays([pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                                          ["n_tokens", "ids_crc32"])

    rows = spark.read.parquet(path).select(id_col, "place", checksum("ids").alias("read")).select(
        id_col, "place", F.shiftright("place", RANGE_BITS).alias("part"), "read.*").checkpoint()
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(W.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("n_tokens").over(W.partitionBy("part").orderBy("place").rowsBetween(W.unboundedPreceding, 0))
    return rows.withColumn("inside", inside - F.col("n_tokens")).join(before, "part").select(
        id_col, (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token-id files of all documents and read back where each one lies."""
    return token_files(with_workers(spark), read(spark, tables_dir, "documents"), tokenizer_path)


def token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token-id files in the shared folder and index what was written."""
    path = run_dir(spark, "token_files")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
