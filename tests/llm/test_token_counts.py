"""Token counts against the tokenizer library, text by text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from panelcast.llm.token_counts import TokenTransducer, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made-up text built to hit word ends, runs of white space and special strings.
PARTS = [*"abcdeht  \n\t.,'s19é漢🎉\xa0　AB", "<|endoftext|>", " the", "ing", "'ll", "\r\n", " water", "   "]


def made_up(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def expected(library, text):
    return len(library.encode(text or "", add_special_tokens=False).ids)


def test_transducer_counts_like_the_library(library):
    transducer = TokenTransducer(PATH)
    for text in made_up(1, 3000):
        assert transducer.count(text) == expected(library, text), repr(text)


@pytest.mark.parametrize("chunk", [3, 7, 1000])
def test_chunks_compose_to_whole_texts(spark, library, chunk):
    texts = [t.replace("<|endoftext|>", "") for t in made_up(2, 60)] + [None, "", "x" * 50, "same", "same"]
    docs = spark.createDataFrame([(i % 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = sorted(tuple(r) for r in count_tokens(docs, PATH, chunk_chars=chunk).collect())
    assert got == sorted((i % 50, len((t or "").encode()), expected(library, t)) for i, t in enumerate(texts))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, PATH).collect() == []
