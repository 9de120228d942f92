"""The corpus pipeline from documents to token files, on small made-up tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ("river stone bridge lantern orchard violin harbour copper meadow thunder paper window candle garden silver "
         "mountain feather anchor pepper velvet").split()


def text(i):
    return " ".join(WORDS[(i * 7 + k * (i % 5 + 1)) % len(WORDS)] + str((i * 31 + k) % 97) for k in range(40))


def tables(spark, documents, labels=(), benchmark=()):
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    for name, rows, schema in (
            ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def document(i, body, source="web"):
    return i, body, "en", source, len(body or "")


@pytest.mark.parametrize("ids", [range(12), [None] * 12, [5] * 12])
def test_clean_documents_reach_the_token_files(spark, ids):
    folder = tables(spark, [document(i, text(n)) for n, i in enumerate(ids)])
    # One source and a share of 150%: every document is taken once, half of the words twice.
    out = corpus_pipeline.run(spark, folder)
    assert 12 <= out.count() <= 24
    assert out.agg(F.count_distinct("ids_crc32")).first()[0] >= 12


def test_copies_and_benchmark_passages_leave(spark):
    rows = [document(i, text(i)) for i in range(8)] + [document(20, text(3)), document(21, text(30)), document(22, None)]
    folder = tables(spark, rows, benchmark=[(1, text(30)), (None, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("_cut", F.lit(1))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        left[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_cut"]
    assert left["toxicity"] == {*range(8), 20, 21, 22}
    assert left["near_duplicates"] == {*range(8), 21, 22}
    assert left["decontamination"] == {*range(8), 22}
    assert left["mixing"] == {*range(8)}  # a text without words has nothing to weigh


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, tables(spark, [])).collect() == []
