"""Tokens against the tokenizers library, packing, vector links against brute force, and the whole pipeline."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarnwatch.llm import bpe, packing, vectors

LETTERS = ["a", "b", "A", "Σ", "İ", "ß", "é", "中", "😀", " ", "\t", "\x1c", "\x85", "1", "'s", "_", "...", "<|endoftext|>", "<|", "th", "ing", "aaaa", "\x00", "한"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of odd letters, and one very long one."""
    random.seed(1)
    odd = ["".join(random.choices(LETTERS, k=random.randint(0, 40))) for _ in range(400)]
    return [*odd, *("".join(random.choices("aehinrst", k=20)) for _ in range(400)), None, "word. " * 30_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_ids_and_texts_equal_the_library(spark, texts, library):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_texts(frame).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens.ids == " ".join(map(str, ids)) and row.tokens.n_tokens == len(ids)
        assert row.tokens.decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_token_once(spark, texts, library):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_sequences(frame.repartition(3), length=256).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for piece in pieces.itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    assert rows["doc_id"].nunique() == len(texts)
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 256
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
    padding = sum(256 - n for n in sizes if n & (n - 1))
    assert padding < 0.05 * sizes.sum()


def test_cuts_have_the_least_cost():
    random.seed(4)
    for _ in range(60):
        places = np.cumsum([0, *random.choices(range(1, 7), k=9)])
        costs = np.array([0, *random.choices([0, 3, 9], k=9)])
        best = {0: 0}
        for j in range(1, 10):
            best[j] = min(best[i] + 8 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 8)
        want = min(best[i] for i in range(10) if places[-1] - places[i] <= 8)
        at, cost = 0, 0
        for cut in packing.window_cuts(places, costs, 8, last=False):
            cost += 8 - (cut - at) + costs[list(places).index(cut)]
            at = cut
        assert cost == want


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [rng.normal(size=16) for _ in range(300)]
    rows += [rows[0] + rng.normal(size=16) * 0.02 for _ in range(120)] + [rows[1] * 3] * 40 + [rows[2]] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e300] * 16, [1e-300] * 16]
    data = [(k, [float(x) for x in v], k % 2 if k < 300 else 0, "x") for k, v in enumerate(rows)]
    data += [(1000 + k, v, 0, "x") for k, v in enumerate(odd)] + [(2000, data[0][1], None, "x")]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, links string")
    got = {r.vec_id: r for r in vectors.link_vectors(frame).collect()}
    unit = vectors.unit_rows(np.array(rows))
    label = np.array([d[2] for d in data[: len(rows)]])
    near = (unit @ unit.T >= vectors.COSINE) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in range(20):
        group = np.array([min([group[k], *group[near[k]]]) for k in range(len(rows))])
    assert [got[k].n_links for k in range(len(rows))] == near.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(len(rows))] == group.tolist()
    assert [got[1000 + k].n_links for k in range(7)] == [0] * 5 + [1, 1] and got[2000].n_links == 0
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_each_stage_of_the_pipeline_keeps_clean_documents(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert docs.columns == columns and docs.where(F.length("text") != F.col("n_chars")).isEmpty()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]
