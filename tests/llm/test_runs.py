"""Runs of repeated words against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from tarnwatch.llm.runs import drop_echoes, find_runs, run_digests


def all_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def left_over(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def made_up(k):
    """Words out of a few letters; every third text is built of two passages that take turns."""
    letters, n = random.choice([1, 2, 2, 2, 3, 4]), random.randint(0, 90)

    def draw(size):
        return [random.randrange(letters) for _ in range(size)]

    if k % 3:
        return draw(n)
    one, other, words = draw(random.randint(1, 9)), draw(random.randint(1, 9)), []
    while len(words) < n:
        words += one * random.randint(1, 5) + other * random.randint(0, 2)
    return words


@pytest.mark.parametrize("least", [7, 12])
def test_runs_equal_brute_force(least):
    random.seed(least)
    for k in range(4_000):
        words = made_up(k)
        start, length, period = find_runs(np.array([*words, 9], np.int32), least)
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == all_runs(words, least), words


def test_texts_lose_their_echoes(spark):
    random.seed(5)
    texts = [" ".join(map(str, made_up(k))) for k in range(60)]
    texts += [None, "", " \n ", "no run\there", "a\x1cb " * 12, "tail " * 30_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, found string").repartition(3)
    rows = {r.doc_id: r for r in drop_echoes(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 1_000 else [(0, 1, len(words))]
        assert [(r.start, r.period, r.length) for r in rows[i].runs] == runs
        assert rows[i].text == (b" ".join(left_over(words, runs)).decode() if runs else text)
        assert rows[i].found == "kept"
    assert drop_echoes(docs.limit(0)).collect() == []


def test_longest_run_is_the_first_of_equal_ones(spark):
    text = "a b " * 6 + "x " + "c d e " * 4
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (2, 0, 12, 2, 6000)
    assert (row[1].n_runs, row[1].start, row[1].length, row[1].period, row[1].exponent_milli) == (0, None, None, None, None)
