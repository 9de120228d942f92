"""SimHash near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from panelcast.llm.components import connected_components
from panelcast.llm.simhash import _links, drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most four bits, by repeated passes over all pairs."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[b] < least[a] and bin(prints[a] ^ prints[b]).count("1") <= 4:
                    least[a], changed = least[b], True
    return least


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 40, 200, 400]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary).upper()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "É é\tÀ", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = {(i, f"{prints[i]:016x}", c) for i, c in plain_components(prints).items()}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in want}


def test_long_posting_lists_keep_every_group_together():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 30, (200, 2)).astype(np.uint64)
    prints = np.unique(rng.choice(seeds, 200) ^ flips[:, 0] ^ flips[:, 1])
    found = _links(np.zeros(len(prints), np.int64), prints, 4)
    numbered = {int(p): i for i, p in enumerate(prints)}

    def groups(pairs):
        least = list(range(len(prints)))
        for _ in prints:
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        return least

    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and np.bitwise_count(a ^ b) <= 4]
    linked = [(numbered[int(a)], numbered[int(b)]) for pair in found for a, b in zip(*pair)]
    assert groups(linked) == groups(near)
    assert len(linked) < len(prints)


def test_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain, "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    one, two, three = ("%s river stone bridge lantern orchard" % w for w in ("alpha", "beta", "gamma"))
    rows = [(None, one, "a"), (7, two, "b"), (7, two, "c"), (7, three, "d"), (None, two, "e"), (None, "", "f"), (None, None, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert got == sorted([(0, one), (7, two), (7, three), (0, "")])
