"""Personal data in texts: patterns propose spans, checksums confirm, context weighs.

E-mail and network addresses, card numbers and international phone numbers are
reported wherever they are well formed.  Account numbers need a right checksum;
national phone and identity numbers look like many other numbers, so only words
around them turn them into findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read, with_workers

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9][0-9.]*+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+")
LOCAL_PHONE = re.compile(r"(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
IDENTITY = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])")

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "local_phone", "identity")
# How sure the form alone makes us, and the words nearby that make us surer.
CERTAINTY = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "account": 0.9, "local_phone": 0.3, "identity": 0.3}
CONTEXT = {
    "email": re.compile(r"mail|contact|write to|correo|schreib"),
    "ip": re.compile(r"\bip\b|address|server|host|adresse|direcci"),
    "card": re.compile(r"card|visa|credit|debit|payment|karte|carte|tarjeta"),
    "phone": re.compile(r"phone|call|\btel|mobile|fax|whatsapp|telefon|anruf|appel|llam"),
    "account": re.compile(r"iban|account|bank|konto|compte|cuenta"),
    "local_phone": re.compile(r"phone|call|\btel|mobile|fax|whatsapp|telefon|anruf|appel|llam"),
    "identity": re.compile(r"\bssn\b|social security|identity|\bid\b|ausweis|identit|identidad"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_CERTAINTY = 0.5
SHORTEST_ACCOUNT = 15

FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others (cards)."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Found from the @ backwards: a long text without any @ is read once.
    free = 0
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        if start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for chunk in DOTTED.finditer(text):
        if chunk.group().count(".") >= 3:
            for found in IP.finditer(text, chunk.start(), chunk.end()):
                if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found.group().split("."))):
                    yield found.span()


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = _digits(found.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    return (found.span() for found in PHONE.finditer(text) if 9 <= len(_digits(found.group())) <= 15)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; words in capitals behind a number do not belong to it."""
    for found in ACCOUNT.finditer(text):
        start, end = found.span()
        if start and text[start - 1].isalnum():
            continue
        while end > start and (end < len(text) and text[end].isalnum()):
            end = text.rfind(" ", start, end)
        while end > start:
            account = text[start:end].replace(" ", "")
            if len(account) < SHORTEST_ACCOUNT:
                break
            if passes_mod_97(account):
                yield start, end
                break
            end = text.rfind(" ", start, end)


def _standing_alone(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (found.span() for found in pattern.finditer(text) if not found.start() or text[found.start() - 1] not in "0123456789-.+")


FINDERS = {
    "email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "account": _accounts,
    "local_phone": lambda text: _standing_alone(LOCAL_PHONE, text), "identity": lambda text: _standing_alone(IDENTITY, text),
}


def find(text: str) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) of a text by kind, then start, in code points, ends exclusive."""
    found, taken = [], []
    for kind in KINDS:
        for start, end in FINDERS[kind](text):
            nearby = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
            score = min(1.0, CERTAINTY[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(nearby.lower())))
            if kind in BASE_KINDS or score >= MIN_CERTAINTY and not any(a < end and start < b for a, b in taken):
                found.append((kind, start, end, score))
        taken = [span[1:3] for span in found]
    return found


def personal_data(text: Column) -> Column:
    """Findings in a text column: an array of ``kind``, ``start``, ``end``, ``score``.

    They are ordered by kind (as in ``KINDS``), then start.  Offsets count code
    points from 0, ends are exclusive.  E-mails, network addresses, cards and
    international phones do not overlap others of their kind; the other kinds
    are listed only where no earlier finding lies.  Null and empty texts have
    no findings.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "score"), one)) for one in find(text.as_py() or "")]
                         for text in texts], FOUND)

    return of_texts(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, to mask it or leave the document out."""
    docs = read(with_workers(spark), tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    counts = [F.size(_of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                       F.array_max("found.score").alias("top_score"))
