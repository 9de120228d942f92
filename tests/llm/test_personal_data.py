"""Personal data against the plain patterns, on made-up texts and numbers."""

import hashlib
import random
import re
import tempfile

from pyspark.sql import functions as F

from panelcast.llm.personal_data import BASE_KINDS, document_personal_data, find, passes_luhn, passes_mod_97, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_check(kind, text):
    digits = re.sub(r"\D", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_find(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if plain_check(kind, m.group())]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@", ".", ".", "-", "_", "+", "1", "25", "255", "256", "0", "00", " ", " ", "(", ")", "é", "x@y.z", "1.2.3.4",
             "+1 (555) 010-0199", "4111 1111 1111 1111", "4111-1111-1111-1112", "\n", "%", "漢"]  # made-up numbers
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert [one[:3] for one in find(text) if one[0] in BASE_KINDS] == plain_find(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB82WEST12345698765433")


def test_checksums_and_context_decide_about_further_spans():
    def kinds(text):
        return {(kind, text[a:b]) for kind, a, b, _ in find(text)}

    assert ("account", "DE89 3704 0044 0532 0130 00") in kinds("Pay to DE89 3704 0044 0532 0130 00 AND SOON")
    assert not any(kind == "account" for kind, _ in kinds("Pay to DE88 3704 0044 0532 0130 00 AND SOON"))
    assert kinds("please call 555-010-0199 today") == {("local_phone", "555-010-0199")}
    assert kinds("part 555-010-0199 of the list") == set()
    assert kinds("her SSN is 123-45-6789.") == {("identity", "123-45-6789")}
    scores = [find(text)[0][3] for text in ("server 10.0.0.1", "version 10.0.0.1")]
    assert scores[0] > scores[1]


def test_long_texts_are_read_once():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1(" * 500_000, "A1" * 1_000_000, "@a" * 500_000):
        assert len(find(text)) <= 250_000


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, "é a@b.c", 0), (2, "é a@b.c", 0)], "doc_id long, text string, found int")
    got = docs.select("doc_id", personal_data(F.col("text")).alias("spans")).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 1]
    assert {tuple(s)[:3] for r in got for s in r.spans} == {("email", 2, 7)}
    assert docs.limit(0).select(personal_data(F.col("text"))).collect() == []


def test_documents_list_their_findings(spark):
    texts = {1: "+1 (555) 010-0199 or a@b.cc, IBAN GB82 WEST 1234 5698 7654 32", 2: None}  # made-up contacts
    folder = tempfile.mkdtemp(prefix="personal-data-")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, folder).collect()}
    base = "email:21:27,phone:0:17"
    assert tuple(got[1])[1:7] == (1, 0, 0, 1, hashlib.sha256(base.encode()).hexdigest(), base + ",account:34:61")
    assert tuple(got[2])[1:7] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
