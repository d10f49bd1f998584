"""Odd tables for the corpus pipeline and its operators: clashing names, missing texts, repeated rows, no rows."""

import random
from time import perf_counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarnwatch.llm import near, quality
from tarnwatch.llm.urls import Rule, RuleTrie

CLASHING = {"score": 0.5, "predicted": "mine", "lines_dropped": 7, "replaced": "no", "rest": 1, "runs": "x", "doc": "y"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: sentences of random words, some missing, empty or repeated, with columns named like those of operators."""
    random.seed(15)
    words = ["".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(random.choices(words, k=60)).capitalize() + ". Call 375-555-4393." for _ in range(60)]
    texts += [None, "", texts[0], "long " * 20_000]
    rows = [(k, t, None if t is None else len(t)) for k, t in enumerate(texts)] + [(3, texts[3], len(texts[3]))]
    place = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumns({k: F.lit(v) for k, v in CLASHING.items()})
    docs.write.parquet(str(place / "documents.parquet"))
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(64)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(place / "labels.parquet"))
    return str(place)


@pytest.mark.parametrize("rows", ["all", "none"])
def test_stages_keep_the_documents_own_columns(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs if rows == "all" else docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        found = left.collect()
        assert bool(found) == (rows == "all"), name
        assert all(r[k] == v for r in found for k, v in CLASHING.items()), name
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.isEmpty() == (rows == "none")


def test_repeated_rows_of_near_copies_are_compared_once(spark, monkeypatch):
    random.seed(16)
    words = ["".join(random.choices("abcdefghij", k=5)) for _ in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:100], "other", *words[101:]]))] * 150
    sizes = []
    check = near._check

    def counted(pairs, sketches):
        sizes.append(pairs.join(sketches.select(F.col("doc_id").alias("a")), "a").join(sketches.select(F.col("doc_id").alias("b")), "b").count())
        return check(pairs, sketches)

    monkeypatch.setattr(near, "_check", counted)
    found = near.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 300 and {(r.doc_id, r.group_id, r.kept) for r in found} == {(1, 1, True), (2, 1, False)}
    assert sum(sizes) <= 2


def test_rule_scores_follow_from_the_rules_that_hold(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = quality.fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = quality.with_statistics(docs).collect()
    scores = sorted((r.doc_id, r.score) for r in quality.score_quality(docs, model).collect())
    want = []
    for r in rows:
        held = [all((r[c.statistic] > c.limit) == c.above for c in rule) for rule in model.rules]
        logit = model.intercept + sum(w for w, h in zip(model.weights, held, strict=True) if h)
        want.append((r.doc_id, 1 / (1 + 2.718281828459045**-logit)))
    for (a, x), (b, y) in zip(scores, sorted(want), strict=True):
        assert a == b and abs(x - y) < 1e-9


def test_many_endings_do_not_slow_a_lookup():
    def seconds(n):
        trie = RuleTrie([Rule("block", "example.org", f"/{k:06}") for k in range(n)])
        start = perf_counter()
        for k in range(3_000):
            assert trie.find("www.example.org", f"/{k % n:06}x/y").path == f"/{k % n:06}"
        return perf_counter() - start

    assert seconds(50_000) < 20 * seconds(500)


def test_longest_rule_equals_a_search_through_all(spark):
    random.seed(17)
    hosts, paths = ["", "org", "a.org", "b.a.org", "com"], ["", "/", "/a", "/a/", "/a/b", "/ab"]
    for _ in range(200):
        rules = list({(r.host, r.path): r for r in (Rule(random.choice(["allow", "block"]), random.choice(hosts), random.choice(paths)) for _ in range(8))}.values())
        trie = RuleTrie(rules)
        for host in ("a.org", "c.b.a.org", "xa.org", "com", ""):
            for path in ("", "/", "/a", "/ab/c", "/a/b/c", "/b"):
                fit = [r for r in rules if (host == r.host or host.endswith("." + r.host) or not r.host) and path.startswith(r.path)]
                assert trie.find(host, path) == max(fit, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)
