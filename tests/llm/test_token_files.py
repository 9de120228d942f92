"""Token files: an exact round trip through the written ids."""

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelcast.llm.token_files import batches, encoder, read_token_files, write_token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_ids_round_trip(spark):
    rng, library = random.Random(3), Tokenizer.from_file(PATH)
    parts = ["the ", "river", ", ", "\n", "  ", "é", "<|endoftext|>", "a.", " b!", "\n \n", "zqx "]  # made-up text
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for i in range(80)} | {80: None, 81: ""}
    rows = list(texts.items())
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    path = tempfile.mkdtemp(prefix="token-files-") + "/out"
    write_token_files(docs, path, PATH)
    stored = {r.doc_id: r.ids for r in spark.read.parquet(path).collect()}
    start = 0
    read = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    assert len(read) == len(texts)
    for i in sorted(texts):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert stored[i] == ids
        assert tuple(read[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_rows_and_no_rows(spark):
    path = tempfile.mkdtemp(prefix="token-files-")
    write_token_files(spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string"), path + "/a", PATH)
    assert sorted(r.start for r in read_token_files(spark, path + "/a").collect()) == [0, 2, 4]
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path + "/b", PATH)
    assert read_token_files(spark, path + "/b").collect() == []


def test_ids_equal_the_library_on_any_mix_of_characters():
    rng, library = random.Random(5), Tokenizer.from_file(PATH)
    parts = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "it's", "'re", "word", "word.", "Wort,", "\u00e9t\u00e9!", "12", "3.5",
             "%%%", "<|endoftext|>", "\u6f22\u5b57", "a\u0301.", ";", "x\n", "\nx"]  # made-up text
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    want = [library.encode(text, add_special_tokens=False).ids + [2] for text in texts]
    ids, ends = encoder(PATH).encode(pa.array(texts), 2)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == want
    sliced = [encoder(PATH).encode(part, 2)[0] for part in batches(pa.array(texts).slice(7, 900), 5000)]
    assert len(sliced) > 2 and np.concatenate(sliced).tolist() == sum(want[7:907], [])


def test_repeated_ids_lie_where_the_file_has_them(spark):
    docs = spark.createDataFrame([(i % 3, "word " * i) for i in range(30)], "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="token-files-") + "/out"
    write_token_files(docs, path, PATH)
    stored = sorted(spark.read.parquet(path).collect(), key=lambda r: r.place)
    want, start = [], 0
    for row in stored:
        want.append((row.doc_id, start, len(row.ids)))
        start += len(row.ids)
    assert sorted(want) == sorted(tuple(r)[:3] for r in read_token_files(spark, path).collect())
