"""Source mixing against step-by-step sharing, and the cut of every source."""

import random

from pyspark.sql import functions as F

from panelcast.llm.mixing import mix, mixed_documents


def plain_targets(sizes):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    capped, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[n] for n in capped)
        free = [n for n in names if n not in capped]
        target = {n: 2.0 * sizes[n] for n in capped} | {n: left * weight[n] / sum(map(weight.get, free)) for n in free}
        over = {n for n in free if target[n] > 2 * sizes[n]}
        if not over:
            return target
        capped |= over


def test_targets_and_taken(spark):
    rng = random.Random(4)
    sources = ["b", "a", "é", None, "Z", "one"]
    rows = [(i, rng.choice(sources[:5]), " ".join("w" * rng.randint(1, 3) for _ in range(rng.choice([0, 1, 30, 200]))), "x")
            for i in range(300)] + [(300, "one", "a\x0bb c\n d", "x"), (301, "one", None, "x"), (7, "a", "same id", "x"), (7, "a", "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    got = mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    assert sizes["one"] == 3
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(5)).collect()))


def test_documents_carry_the_words_taken(spark):
    rows = [(i, "ab"[i % 2], f"t{i}  one\ttwo\nthree " * (i % 5), 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int").withColumn("_cut", F.lit("x"))
    want = {r.doc_id: r.taken for r in mix(docs).collect() if r.taken}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    got, text = {}, {r[0]: r[2] for r in rows}
    for r in out.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
        assert text[r.doc_id].startswith(r.text) and r["_cut"] == "x"
        assert r.n_chars == (1 if r.text == text[r.doc_id] else len(r.text))
    assert got == want


def test_no_rows_and_no_words(spark):
    schema = "doc_id long, source string, text string"
    assert mix(spark.createDataFrame([], schema)).collect() == []
    assert [r.taken for r in mix(spark.createDataFrame([(1, "a", None), (2, None, " ")], schema)).collect()] == [0, 0]
