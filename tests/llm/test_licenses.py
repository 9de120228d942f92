"""License notices against a comparison of every part with every template."""

import re
import textwrap

from panelcast.llm.licenses import NOTICES, scan_licenses


def plain_pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(text):
    found, text = [], text or ""
    talk = re.compile("licen[cs]e|permission|redistribut|public domain|cc[ -]by|cc0", re.IGNORECASE)
    paragraphs = {part for part in re.split(r"\n(?:[\W_]*\n)+", text) if "\n" in part}
    sentences = {part for part in re.split(r"(?<=[.!?:;])\s+", text) if talk.search(part)}
    for line in {*text.split("\n"), text} | paragraphs | sentences:
        own = plain_pairs(line)
        scores = [(-2 * len({*own} & {*plain_pairs(t)}) / (len(own) + len(plain_pairs(t))), name) for name, t in NOTICES if own]
        if scores and min(scores)[0] <= -0.8:
            found.append((*min(scores), line))
    return sorted(found)


def test_matches_plain_comparison(spark):
    texts = [None, "", "MIT", "some prose\nReleased under the MIT license!\nmore", "x\n\nLicensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 2", "license license license license",
             NOTICES[3][1].replace("\n", " ") + "\n" + NOTICES[5][1].upper(), "Released under the\tMIT License now",
             "the GNU General Public License", "Licensed under the Apache License, Version 2.0."] + [" ".join(t.split()[:-1]) for _, t in NOTICES]
    docs = spark.createDataFrame([(i % 20, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    got = sorted((r.doc_id, r.best_license or "", r.notices) for r in scan_licenses(docs, notices).collect())
    want = [(i % 20, plain(t)) for i, t in enumerate(texts)]
    assert got == sorted((i, found[0][1] if found else "", [line for *_, line in found]) for i, found in want)


def test_no_rows_and_no_templates(spark):
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    docs = spark.createDataFrame([(1, "Licensed under the MIT License.")], "doc_id long, text string")
    assert scan_licenses(docs.limit(0), notices).collect() == []
    assert [r.licenses for r in scan_licenses(docs, notices.limit(0)).collect()] == [[]]


MIT = ["MIT License", "Copyright (c) 2020 A. Writer", next(text for _, text in NOTICES if text.startswith("Permission is hereby")),
       "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
       "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."]


def test_wrapped_and_enclosed_notices(spark):
    prose = "The river rises in the hills. It is long."
    texts = {width: "\n\n".join([prose, *(textwrap.fill(part, width) for part in MIT), prose]) for width in (40, 72, 78, 100)}
    texts[1] = "\n".join(" * " + line for line in texts[72].split("\n"))  # as a comment in source code
    texts[2] = f"{prose} Licensed under the MIT License. {prose}"
    texts[3] = f"{prose}\nReleased\nunder the MIT License. {prose}"
    texts[4] = f"{prose} She got her driving licence, with permission."
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs, notices).collect()}
    assert got == {i: [] if i == 4 else ["MIT"] for i in texts}
