"""Document fingerprints: recovered differences against plain set differences."""

import hashlib
import random

from pyspark.sql import functions as F

from panelcast.llm.sketches import compare_versions, differing, digests, likeness, peel, sketch, subtract


def test_peeling_recovers_every_difference(spark):
    rng = random.Random(6)
    rows = []
    for n in (0, 1, 3, 8, 20, 60):
        a = [rng.getrandbits(63) - (1 << 62) for _ in range(n)]
        b = [*a[: n // 2], *(rng.getrandbits(63) for _ in range(n // 3))]
        rows.append((a, b))
    frame = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")
    a, b = F.col("a"), F.col("b")
    large = F.lit(512)
    got = frame.select("a", "b", differing(a, b).alias("tried"), likeness(a, b).alias("likeness"),
                       peel(subtract(sketch(a, large), sketch(b, large)), large).alias("peeled"),
                       peel(subtract(sketch(a, F.lit(1)), sketch(b, F.lit(1))), F.lit(1)).alias("stuck")).collect()
    for r in got:
        apart, both = len({*r.a} ^ {*r.b}), len(r.a) + len(r.b)
        assert r.tried == r.peeled == apart
        assert abs(r.likeness - ((both - apart) / both if both else 1)) < 1e-12
    assert got[-1].stuck is None


def test_versions(spark):
    texts = {3: "one two three\nfour five six\n" * 3 + "seven", 1: "ab", 9: None, 12: "é" * 41, 20: "last " * 300, 21: "ab"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, next string")
    got = {r.doc_id: r for r in compare_versions(docs).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[following] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + other[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
    assert got[1].fingerprint == got[21].fingerprint and got[21].near_next == 1


def test_whole_text_is_digested_and_odd_rows(spark):
    one = spark.createDataFrame([("a b " * 40 + "\n\nc\n", )], "text string").select(F.size(digests(F.col("text")))).first()[0]
    assert one == 6
    odd = spark.createDataFrame([(None, "x y"), (1, "a"), (1, "a"), (1, "b")], "doc_id long, text string")
    assert len(compare_versions(odd).collect()) == 4
    assert compare_versions(odd.limit(0)).collect() == []
    assert compare_versions(odd.limit(0).union(odd.where("text = 'b'"))).first().near_next == 1


def test_repeated_paragraphs_count_each_time(spark):
    texts = [("a\n" * 9 + "b\n", "a\n" * 9 + "c\n", 0.9), ("a\n" * 6 + "b\n" * 2, "b\n" * 2 + "a\n" * 2, 2 / 3), ("", "a\n", 0.0)]
    frame = spark.createDataFrame(texts, "a string, b string, want double")
    for r in frame.select("want", likeness(digests(F.col("a")), digests(F.col("b"))).alias("got")).collect():
        assert abs(r.got - r.want) < 1e-12
