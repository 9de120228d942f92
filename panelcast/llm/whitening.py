"""Embedding whitening from exact integer statistics.

Vectors are rounded down to a fixed grid, which makes their entries integers.
Sums of products are then taken by counting bits: the entries of a block of
rows are shifted to start at zero and cut into bit planes, each packed into
64-bit words across the rows; the bits that two planes share, weighted by their
places, add up to the exact sum of products.  The covariance is centred while
the numbers are still integers, so only its final value is rounded, once, and
its eigenvectors give the axes and scales that make the data white.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read, with_workers

STEPS = 256  # grid steps per unit
COMPONENTS = 4
BLOCK_ROWS = 8192
LARGEST = 1 << 62
LEAST_SHARE = 1e-13  # an axis with less of the variance than this has none


def on_grid(vectors: pa.Array, steps: int = STEPS) -> list[np.ndarray | None]:
    """Each vector's entries as floor(steps * entry), or None where it or an entry is null or not finite."""
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    entries = vectors.flatten().cast(pa.float64())
    values = np.floor(steps * entries.fill_null(np.nan).to_numpy(zero_copy_only=False))
    ends = np.cumsum(lengths)
    bad = np.asarray(vectors.is_null().to_numpy(zero_copy_only=False)).copy()
    bad[np.searchsorted(ends, np.flatnonzero(~np.isfinite(values)), "right")] = True
    values[~np.isfinite(values)] = 0
    whole = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return [None if out else whole[end - n:end] for out, end, n in zip(bad.tolist(), ends.tolist(), lengths.tolist())]


def quantised(vector: Column, steps: int = STEPS) -> Column:
    """Vectors on the grid as integers; null where the vector or an entry is null or not finite."""

    @F.arrow_udf("array<bigint>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(on_grid(vectors, steps), pa.list_(pa.int64()))

    return of_vectors(vector)


def _planes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of the columns of non-negative ``rows``: packed words, column and place of each."""
    padded = np.zeros((-len(rows) % 64 + len(rows), rows.shape[1]), np.int64)
    padded[:len(rows)] = rows
    bits = [int(top).bit_length() for top in rows.max(axis=0)]
    column = np.repeat(np.arange(len(bits)), bits)
    place = np.concatenate([np.arange(n) for n in bits] or [np.arange(0)]).astype(np.int64)
    words = np.packbits((padded[:, column] >> place & 1).astype(bool), axis=0)
    return np.ascontiguousarray(words.T).view(np.uint64), column, place


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of an integer matrix, as Python integers."""
    least = rows.min(axis=0)
    words, column, place = _planes(rows - least)
    d = rows.shape[1]
    shared = np.zeros((len(words), len(words)), np.int64)
    for i in range(len(words)):
        shared[i, i:] = np.bitwise_count(words[i] & words[i:]).sum(axis=1, dtype=np.int64)
    shared += np.triu(shared, 1).T
    wide = object if 2 * int(place.max(initial=0)) + len(rows).bit_length() > 60 else np.int64
    weight = np.array([1 << p for p in place.tolist()], wide)
    shifted, sums = np.zeros((d, d), wide), np.zeros(d, wide)
    if len(words):
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        used = column[starts]
        weighted = shared.astype(wide) * weight[:, None] * weight
        shifted[np.ix_(used, used)] = np.add.reduceat(np.add.reduceat(weighted, starts, axis=0), starts, axis=1)
        sums[used] = np.add.reduceat(np.diag(shared).astype(wide) * weight, starts)
    # The shift by each column's least entry is undone in full-size integers.
    shifted, sums, least = shifted.astype(object), sums.astype(object), least.astype(object)
    cross = np.outer(sums, least)
    return shifted + cross + cross.T + len(rows) * np.outer(least, least)


@dataclass(frozen=True)
class Whitening:
    """What turns a vector on the grid into white components."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray  # one column per component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def solve(n: int, sums: list[int], cross: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """The leading axes of the covariance of ``n`` vectors with these sums and sums of products.

    Axes without variance scale nothing: their variance is given as NaN.
    """
    d = len(sums)
    covariance = np.array([[(n * int(cross[i, j]) - sums[i] * sums[j]) / (n * n) for j in range(d)] for i in range(d)], np.float64).reshape(d, d)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    variances = np.where(variances > LEAST_SHARE * total, variances, np.nan)
    scaled = (axes / np.sqrt(variances))[:, ~np.isnan(variances)]
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0)
    return Whitening(n, tuple(sums), axes, variances, np.nan_to_num(variances) / total if total else np.zeros(len(variances)), float(error))


def fit(vectors: DataFrame, col: str, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors in ``col`` (integers, as from ``quantised``); None without any.

    Every distinct vector counts once, however often it is repeated.  Vectors
    must have one length; if they do not, the length most of them have is used,
    the larger one among equals.  Only one sum per pair of dimensions reaches
    the driver.
    """

    def scatter(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column(0).drop_null()
            lengths, ends = np.asarray(lists.value_lengths()), np.cumsum(np.asarray(lists.value_lengths()))
            values = lists.flatten().to_numpy()
            for d in np.unique(lengths).tolist():
                chosen = np.flatnonzero(lengths == d)
                for start in range(0, len(chosen), BLOCK_ROWS):
                    at = chosen[start:start + BLOCK_ROWS]
                    rows = np.ones((len(at), d + 1), np.int64)  # a column of ones brings the counts and sums along
                    rows[:, 1:] = values[(ends[at] - d)[:, None] + np.arange(d)]
                    totals[d] = totals.get(d, 0) + products(rows)
        for d, cross in totals.items():
            i, j = np.triu_indices(d + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), d)), pa.array(i), pa.array(j), pa.array([str(v) for v in cross[i, j]])], ["d", "i", "j", "total"])

    distinct = vectors.select(col).distinct()
    sums = distinct.mapInArrow(scatter, "d bigint, i bigint, j bigint, total string").groupBy("d", "i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    counts = {row.d: int(row.total) for row in sums if row.i == row.j == 0}
    if not counts:
        return None
    d = max(counts, key=lambda d: (counts[d], d))
    cross = np.zeros((d + 1, d + 1), object)
    for row in sums:
        if row.d == d:
            cross[row.i, row.j] = cross[row.j, row.i] = int(row.total)
    return solve(counts[d], [int(v) for v in cross[0, 1:]], cross[1:, 1:], components)


def deviations(rows: np.ndarray, n: int, sums: tuple[int, ...]) -> list[int | None]:
    """Exact squared distance of each row, times n, from the sums; None beyond 64 bits."""
    most = int(np.abs(rows).max(initial=0)) * max(map(abs, sums), default=0) * max(len(sums), 1)
    wide = rows.astype(object) if max(most, int(np.abs(rows).max(initial=0)) ** 2 * max(len(sums), 1)) >= LARGEST else rows
    squares, shares = (wide * wide).sum(axis=1).tolist(), (wide @ np.array(sums, wide.dtype)).tolist()
    rest = sum(s * s for s in sums)
    exact = [n * n * square - 2 * n * share + rest for square, share in zip(squares, shares)]
    return [value if value < 1 << 63 else None for value in exact]


def whiten(vector: Column, model: Whitening, steps: int = STEPS) -> Column:
    """``deviation`` and ``whitened`` (one number per component) of a vector column.

    Null where the vector or an entry is null or not finite, or its length is
    not the model's.  ``deviation`` is null if it does not fit 64 bits, and a
    component without variance is null.
    """
    d = len(model.sums)
    scaled, mean = model.axes / np.sqrt(model.variances), np.array([s / model.n for s in model.sums])
    result = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        own = [row if row is not None and len(row) == d else None for row in on_grid(vectors, steps)]
        there = [i for i, row in enumerate(own) if row is not None]
        rows = np.array([own[i] for i in there], np.int64).reshape(len(there), d)
        white = (rows - mean) @ scaled
        components = pa.ListArray.from_arrays(
            np.arange(len(there) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel(), from_pandas=True))
        found = pa.StructArray.from_arrays([pa.array(deviations(rows, model.n, model.sums), pa.int64()), components], fields=list(result))
        place = np.full(len(own), -1)
        place[there] = np.arange(len(there))
        return found.take(pa.array(place, mask=place < 0))

    return of_vectors(vector)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading white components of every embedding, for search and clustering."""
    rows = read(with_workers(spark), tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit(rows.select(quantised(F.col("embedding")).alias("x")), "x")
    if model is None:
        return rows.limit(0).selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    found = rows.select("vec_id", whiten(F.col("embedding"), model).alias("found"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
