"""Token counts of whole documents from a compiled finite-state tokenizer.

A byte-pair tokenizer is compiled, state by state as texts need it, into a
deterministic transducer: it reads a word one symbol at a time and every
transition carries how many tokens the step adds.  A state remembers only what
later symbols can still change: the end of the word that may grow into a
vocabulary entry, and the token that ends before each of its cut points.

Long texts are cut into chunks.  A chunk maps to a small summary (the text
before its first safe cut, the tokens between its cuts, the text after its last
cut); summaries compose associatively, so chunks are counted in parallel and a
scan over the summaries gives the count of the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read, with_workers
from panelcast.llm.pieces import Memo, first_cut, last_cut, pieces

CHUNK_CHARS = 1_000_000
MAX_STATES = 300_000
MAX_PIECES = 600_000
MARKS = tuple(",.;:!?")


def _byte_symbols(alphabet: list[str]) -> list[str]:
    """The character a byte-level vocabulary writes for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the remaining characters of the alphabet in order.
    """
    rest = iter(sorted(c for c in alphabet if ord(c) > 255))
    return [chr(byte) if chr(byte) in alphabet else next(rest) for byte in range(256)]


class TokenTransducer:
    """Counts the tokens a byte-level BPE tokenizer file gives for a text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        letters = self.tokenizer.pre_tokenizer.alphabet()
        self.symbols = _byte_symbols(letters)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokens = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.stems = {token[:i] for token in self.tokens for i in range(1, len(token))}
        self.adjacent = Memo(self._stay_apart, MAX_STATES)
        self.spaced = Memo(lambda piece: self._count_piece(" " + piece), MAX_PIECES)
        self._restart()

    def _restart(self) -> None:
        # A state: (end of the word, token before each cut point in it, tokens up to each cut point).
        self.states = [("", (None,), (0,))]
        self.number = {self.states[0]: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the tokenizer keeps these two tokens side by side unmerged."""
        return [t.value for t in self.tokenizer.model.tokenize(pair[0] + pair[1])] == list(pair)

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: next state and tokens added."""
        ending, before, counts = self.states[state]
        ending += self.symbols[byte]
        for start in range(len(ending)):
            token = ending[start:]
            if token in self.tokens and before[start] != "" and (
                    before[start] is None or self.adjacent[before[start], token]):
                break
        else:
            raise ValueError(f"no vocabulary entry ends in byte {byte}")
        added = counts[start] + 1
        before, counts = (*before, token), (*(n - added for n in counts), 0)
        alive = [ending[i:] in self.stems for i in range(len(ending))] + [True]
        cut = alive.index(True)
        following = (
            ending[cut:],
            tuple(b if live else "" for b, live in zip(before[cut:], alive[cut:])),
            tuple(n if live else 0 for n, live in zip(counts[cut:], alive[cut:])),
        )
        if following not in self.number:
            self.number[following] = len(self.states)
            self.states.append(following)
            self.steps.append({})
        self.steps[state][byte] = self.number[following], added
        return self.steps[state][byte]

    def _count_word(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self._restart()
        state = total = 0
        steps = self.steps
        for byte in word:
            state, added = steps[state].get(byte) or self._compile(state, byte)
            total += added
        return total

    def _count_piece(self, piece: str) -> int:
        # Most pieces are one word, perhaps with a mark behind it: no need to ask the tokenizer.
        if piece[1:].isalpha() and piece[0] == " ":
            return self._count_word(piece.encode())
        if piece[-1:] in MARKS and piece[1:-1].isalpha() and piece[0] == " ":
            return self.spaced[piece[1:-1]] + 1
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        return sum(self._count_word(piece[start:end].encode()) for _, (start, end) in words)

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token written out in it counts as one token."""
        for token in self.special:
            if token in text:
                return sum(map(self.count, text.split(token))) + text.count(token)
        first, rest = pieces(text)
        return self._count_piece(first) + sum(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """The compiled tokenizer of this worker."""
    return TokenTransducer(path)


SUMMARY = "struct<head: string, tokens: bigint, tail: string>"


def summarize(text: str, opens: bool, closes: bool, count) -> dict:
    """Map of one chunk; ``tail`` is null when the chunk holds no safe cut."""
    start = 0 if opens else first_cut(text)
    end = len(text) if closes else last_cut(text)
    if start < 0 or end < 0 or (end == 0 and not closes):
        return {"head": text, "tokens": 0, "tail": None}
    return {"head": text[:start], "tokens": count(text[start:end]), "tail": text[end:]}


def compose(maps: list[dict], count) -> int:
    """Tokens of the texts that lie across the chunks' ends."""
    open_text, total = "", 0
    for one in maps:
        open_text += one["head"]
        if one["tail"] is not None:
            total += count(open_text) if open_text else 0
            open_text = one["tail"]
    return total + (count(open_text) if open_text else 0)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every row's whole text.

    A null text counts as empty: no bytes, no tokens.  Repeated rows and rows
    with a null id keep a row of their own; other columns are not carried.
    """

    @F.arrow_udf(SUMMARY)
    def chunk_maps(text: pa.Array, opens: pa.Array, closes: pa.Array) -> pa.Array:
        count = transducer(tokenizer_path).count
        rows = zip(text.to_pylist(), opens.to_pylist(), closes.to_pylist())
        return pa.array([summarize(*row, count) for row in rows], pa.struct(
            [("head", pa.string()), ("tokens", pa.int64()), ("tail", pa.string())]))

    @F.arrow_udf("bigint")
    def joints(maps: pa.Array) -> pa.Array:
        count = transducer(tokenizer_path).count
        return pa.array([compose(row, count) for row in maps.to_pylist()], pa.int64())

    text = F.col("text")
    starts = F.sequence(F.lit(0), F.greatest(F.char_length(text) - 1, F.lit(0)), F.lit(chunk_chars))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = rows.select(
        "row", "id", F.size(starts).alias("n_chunks"),
        F.posexplode(F.transform(starts, lambda at: F.substring(text, at + 1, F.lit(chunk_chars)))).alias("at", "chunk"))
    mapped = chunks.select("row", "id", "at", F.octet_length("chunk").cast("bigint").alias("n_bytes"),
                           chunk_maps("chunk", F.col("at") == 0, F.col("at") == F.col("n_chunks") - 1).alias("map"))
    whole = mapped.groupBy("row", "id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("map.tokens").alias("inner"),
        F.array_sort(F.collect_list(F.struct("at", "map.head", "map.tail"))).alias("maps"))
    return whole.select(F.col("id").alias(id_col), "n_bytes", (F.col("inner") + joints("maps")).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Tokens of each document, and whether it is longer than a model's window."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read(with_workers(spark), tables_dir, "documents"), path)
    over: Column = F.col("n_tokens") > limit
    return counts.withColumn("over_limit", over)
