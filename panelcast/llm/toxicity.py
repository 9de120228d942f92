"""Toxicity scores from hashed word features and an FTRL-proximal regression.

Words, word stems, pairs of neighbours and pairs with one word between them are
hashed into a fixed number of weights.  Training adapts the rate of every
weight to how often it was updated, and its L1 term keeps all but the telling
weights at exactly zero, so the model that reaches the executors is small.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import fresh_name, read, with_workers, words

HASH_BITS = 20
STEM_BYTES = 5
MAX_EXAMPLES = 12_000
UNKNOWN = float(np.nextafter(0.5, 0))


@dataclass(frozen=True)
class Training:
    """Settings of the regression."""

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 4.0
    l2: float = 1.0
    passes: int = 3


def features(text: bytes | None) -> np.ndarray:
    """Hashed features of a text, repeats included; the first is the constant."""
    own = words(text)
    word = np.fromiter(map(crc32, own), np.uint64, len(own))
    stem = np.fromiter((crc32(w[:STEM_BYTES], 1) for w in own), np.uint64, len(own))
    hashed = np.concatenate([word, stem, word[:-1] * 31 + word[1:] * 17 + 1, word[:-2] * 37 + word[2:] * 19 + 2])
    hashed ^= hashed >> 20
    return np.concatenate([[0], 1 + hashed % ((1 << HASH_BITS) - 1)]).astype(np.int64)


def train(examples: list[tuple[np.ndarray, int]], settings: Training = Training()) -> np.ndarray:
    """Weights after going through the examples in order, ``passes`` times."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights(at):
        pull = np.sign(z[at]) * settings.l1 - z[at]
        return np.where(np.abs(z[at]) <= settings.l1, 0.0,
                        pull / ((settings.smoothing + np.sqrt(n[at])) / settings.rate + settings.l2))

    for at, label in [pair for once in repeat(examples, settings.passes) for pair in once]:
        w = weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        grown = n[at] + error * error
        z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / settings.rate * w
        n[at] = grown
    return weights(np.arange(1 << HASH_BITS))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Non-zero weights (``feature``, ``weight``) learnt from labelled rows.

    At most ``max_examples`` rows are learnt from, chosen by a hash of their
    id; that bounds the one task that trains.  Rows without a label, id or
    text teach nothing.  Without any example the table is empty.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = known.withColumn("order", F.xxhash64("id")).orderBy("order", "id", "label").limit(max_examples)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").select("order", "text", "label").repartition(1).sortWithinPartitions("order", "text")

    def learn(batches):
        rows = [(np.unique(features(text.as_py())), label.as_py())
                for batch in batches for text, label in zip(batch.column(1), batch.column(2))]
        if rows:
            weights = train(rows)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])

    return examples.mapInArrow(learn, "feature bigint, weight double")


def scorer(weights: DataFrame):
    """Function from a text column to its toxicity, 0 to 1.

    Brings the non-zero weights, at most one per hash value, to the executors.
    Null and empty texts get the score of a text without telling words.  Where
    no weight speaks for or against a text, as after learning from no example,
    its score is the largest below one half: nothing is toxic without evidence.
    """
    rows = weights.collect()
    model = weights.sparkSession.sparkContext.broadcast(
        (np.array([r.feature for r in rows], np.int64), np.array([r.weight for r in rows], np.float64)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        at, weight = model.value
        dense = np.zeros(1 << HASH_BITS)
        dense[at] = weight
        sums = []
        for text in texts:
            found = features(text.as_py())
            sums.append(dense[np.unique(found[dense[found] != 0])].sum())
        sums = np.clip(sums, -30, 30)
        return pa.array(np.where(sums == 0, UNKNOWN, 1 / (1 + np.exp(-sums))))

    def of(text: Column) -> Column:
        return score(text.cast("binary"))

    return of


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Rows kept from training to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def fitted_scorer(docs: DataFrame, labels: DataFrame):
    return scorer(fit(docs, labels.where(~held_out(F.col("doc_id")))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the rows that the model never saw marked."""
    docs = read(with_workers(spark), tables_dir, "documents")
    score = fitted_scorer(docs, read(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows the model calls toxic."""
    name = fresh_name(docs, "toxicity")
    return docs.withColumn(name, fitted_scorer(docs, labels)(F.col("text"))).where(F.col(name) < 0.5).drop(name)
