"""Repetitive stretches of texts: maximal runs in which a sequence of words repeats.

A run has at least four periods.  Runs of the shortest periods are read off by
comparing each word with its neighbours.  Longer periods are found at one scale
for each power of two: a hash picks positions that depend only on the words
around them, so a repeated stretch has its picks at the same places every time.
The distance between two picks with equal surroundings proposes a period, and
comparing words from there gives the run's ends.  Where a short period repeats
for long, picks would be dense and could only propose that period again; such
regions are known from the smaller scales and are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
SHORT_PERIODS = (1, 2, 3)
FIRST_SCALE = 4  # finds periods of 4 to 7 words
FIRST_STEP = 64

RUN = "struct<start: bigint, length: bigint, period: bigint>"
RESULT = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                    ("text", pa.string())])

_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of pairs of 64-bit values; equal pairs get equal hashes."""
    value = left * _ODD[0] + (right ^ (right >> _HALF)) * _ODD[1]
    return value ^ (value >> _HALF)


def _short_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of the shortest periods: (start, length, period)."""
    found = []
    for period in SHORT_PERIODS:
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(MIN_WORDS, MIN_PERIODS * period)
        for start, length in zip(starts[long].tolist(), lengths[long].tolist()):
            if period == 1 or (words[start:start + period] != words[start]).any():
                found.append((start, length, period))
    return found


def _picks(hashes: np.ndarray, scale: int, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions whose window of ``scale`` words, or the one after it, has the least hash around."""
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    picked = (hashes[:len(least)] == least) | (hashes[scale:] == least)
    for start, length, period in found:
        if 3 * period <= scale:
            picked[start:max(start, start + length - 2 * scale - period + 1)] = False
    return np.flatnonzero(picked)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays are equal."""
    done, step, most = 0, FIRST_STEP, min(len(a), len(b))
    while done < most:
        differ = a[done:min(done + step, most)] != b[done:min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) of a sequence of word numbers, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    found = _short_runs(words)
    hashes, width, scale = _mixed(words.astype(np.uint64), np.uint64(1)), 1, FIRST_SCALE
    backwards = words[::-1]
    while MIN_PERIODS * scale <= len(words):
        while width < scale:
            hashes, width = _mixed(hashes[:-width], hashes[width:]), 2 * width
        at = _picks(hashes, scale, found)
        around = _mixed(hashes[at], hashes[at + scale])
        order = np.argsort(around, kind="stable")
        at, around = at[order], around[order]
        periods = at[1:] - at[:-1]
        proposed = np.flatnonzero((around[1:] == around[:-1]) & (periods >= scale) & (periods < 2 * scale))
        known: dict[int, int] = {}  # by period, where its last stretch ends
        for start, period in sorted(zip(at[proposed].tolist(), periods[proposed].tolist())):
            if start < known.get(period, 0):
                continue
            after = _agreeing(words[start:], words[start + period:])
            before = _agreeing(backwards[len(words) - start:], backwards[len(words) - start - period:])
            known[period] = start + after
            if after + before + period >= MIN_PERIODS * period:
                found.append((start - before, after + before + period, period))
        scale *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitions(text: Column) -> Column:
    """Runs of a text column and the text without its repeats.

    The result is a struct.  ``runs`` lists every maximal run with at least
    four periods and six words: first word (from 0), length and smallest period
    in words, by start, then period.  ``text`` holds the words outside repeats
    with one space between them: a run keeps its first period, a word that any
    run repeats goes.  Words are separated by ASCII white space.  Null and
    empty texts have no runs and an empty text.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, text: string>")
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            own = (value.as_py() or b"").split()
            numbers = {word: number for number, word in enumerate(dict.fromkeys(own))}
            runs = find_runs(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
            if runs:
                kept = np.ones(len(own), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                own = [own[i] for i in np.flatnonzero(kept).tolist()]
            rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs], "text": b" ".join(own).decode()})
        return pa.array(rows, RESULT)

    return of_texts(text.cast("binary"))
