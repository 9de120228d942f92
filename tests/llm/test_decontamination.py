"""Contamination against a plain search for every window."""

import random
import re

from panelcast.llm.decontamination import contamination, drop_contaminated


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items):
    own, hit, found = plain_words(text), set(), set()
    for item, benchmark in items:
        item_words = plain_words(benchmark)
        width = min(13, len(item_words))
        for start in range(len(item_words) - width + 1 if item_words else 0):
            window = item_words[start:start + width]
            for at in range(len(own) - width + 1):
                if own[at:at + width] == window:
                    hit.update(range(at, at + width))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_plain_search(spark):
    rng = random.Random(9)
    draw = lambda n, k=12: " ".join(rng.choice(["the", "of", "É", "x1", *map(str, range(k))]) for _ in range(n))
    items = [(i, draw(rng.choice([1, 3, 13, 14, 40]), 400)) for i in range(30)] + [(5, "twice named"), (None, "no id here"), (50, None), (51, "--")]
    texts = [None, "", "!!", "a " * 3000]
    for _ in range(60):
        text = draw(rng.randint(0, 300), 400).split()
        for _, benchmark in rng.sample(items, 2):
            at = rng.randint(0, len(text))
            part = (benchmark or "").upper().split()
            text[at:at] = part[:rng.randint(0, len(part))] if rng.random() < 0.5 else part
        texts.append(", ".join(text))
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: plain(t, items) for i, t in enumerate(texts)}
    for block_chars in (1 << 20, 300):
        rows = contamination(docs, benchmark, block_chars=block_chars).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == want
        assert {r.spans for r in rows} == {"kept"}
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[3]}


def test_empty_benchmark_and_no_rows(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in contamination(docs, nothing).collect()] == [(1, "a b", 2, 0, [], False)]
    assert contamination(docs.limit(0), nothing).collect() == []
