"""Token counts against the vocabulary's own library, chunked and whole."""

import random

import pytest
from tokenizers import Tokenizer

from tarnwatch.llm.counts import TokenCounter, count_tokens, vocabulary_path

# Made-up scraps that meet in every order: blanks of all kinds, parts of special tokens, letters of several scripts.
SCRAPS = ["a", "b", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "1", "'s", "'", "re", "...", "<|endoftext|>", "<|", "|>", "中", "é", "😀", "word"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def expected(library, text):
    return len(library.encode(text or "", add_special_tokens=False))


def test_short_chunks_give_the_same_counts(library):
    random.seed(2)
    counter = TokenCounter(library, chunk=64, overlap=28)
    for _ in range(1_500):
        text = "".join(random.choices(SCRAPS, k=random.randint(0, 300)))
        assert counter.count(text) == expected(library, text), text


@pytest.mark.parametrize("text", ["a" * 5000, " " * 3000 + "x", "中" * 3000, "ab" * 50 + " " + "c" * 900, "\n" * 2000 + "a", "<|endoftext|>" * 200])
def test_overlaps_without_a_common_place_are_widened(library, text):
    assert TokenCounter(library, chunk=64, overlap=28).count(text) == expected(library, text)


def test_column_keeps_rows_and_other_columns(spark, library):
    texts = [None, "", " ", "same", "same", "One word, and more.\n\nNext  line " * 3_000, "x" * 40_000]
    docs = spark.createDataFrame([(i, t, "mine", "theirs") for i, t in enumerate(texts)], "doc_id long, text string, n string, rest string")
    rows = {r.doc_id: r for r in count_tokens(docs).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == [expected(library, t) for t in texts]
    assert all(r.n == "mine" and r.rest == "theirs" and r.text == texts[i] for i, r in rows.items())
    assert count_tokens(docs.limit(0)).collect() == []
