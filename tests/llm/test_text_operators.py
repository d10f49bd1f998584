"""Texts: copies, repeated lines, near copies, pseudonyms, languages, quality and URL rules, on rows made up here."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from compare import assert_same_rows, duck
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnwatch.llm import copies, graph, languages, lines, near, pseudonyms, quality, urls
from tarnwatch.llm.samples import fold

DOCS = "doc_id long, text string, rest string, kept string"
LONG = " ".join(f"word{k % 977}" for k in range(60_000))


def docs(spark, texts):
    """Made-up documents, with columns named like those that operators add."""
    return spark.createDataFrame([(k, t, "r", "k") for k, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_and_url_verdicts_equal_their_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same_rows(urls.page_verdicts(spark, path), duck(path), urls.URL_VERDICTS_SQL)
    if folder != "odd":
        assert_same_rows(copies.exact_copies(spark, path), duck(path), copies.EXACT_COPIES_SQL)


def test_texts_that_share_a_digest_stay_apart(spark, tmp_path):
    frame = docs(spark, ["ab", "cd", "a\tb", "a  b", None, "", "ab", LONG]).select("doc_id", "text")
    frame.write.parquet(str(tmp_path / "docs"))

    def by_length(text):
        return F.length(text).cast("string")

    stream = spark.readStream.schema(frame.schema).parquet(str(tmp_path / "docs"))
    for _ in range(2):  # The second run finds nothing new.
        copies.remember(stream, str(tmp_path / "seen"), digest=by_length)
    marked = copies.mark_copies(frame, copies.remembered(spark, str(tmp_path / "seen")), digest=by_length)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked.collect()}
    assert got == {
        0: (0, 2, True), 1: (1, 1, True), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 2, True), 5: (4, 2, False), 6: (0, 2, False), 7: (7, 1, True),
    }


def units_of(line):
    """The line in pieces of 4 words or more up to the end of a sentence, and of 12 at most."""
    out, n = [""], 0
    for word in re.findall(r"\s*\S+\s*|\s+", line):
        out[-1], n = out[-1] + word, n + 1
        if word[-1].isspace() and (n == 12 or n > 3 and word.rstrip()[-1:] in (".", "!", "?")):
            out, n = [*out, ""], 0
    return out if len(out) == 1 or out[-1] else out[:-1]


def without_repeats(texts):
    """Brute force: drop the units of each window that stood before, unless they are in its first place."""
    first, out = {}, []
    for doc, text in enumerate(texts):
        rows = [(line, unit) for line, row in enumerate(text.split("\n")) for unit in units_of(row)]
        full = [i for i, (_, unit) in enumerate(rows) if unit.strip()]
        gone = set()
        for pos in range(len(full) - 2):
            window = tuple(rows[i][1].strip() for i in full[pos : pos + 3])
            at = first.setdefault(window, (doc, pos))
            if at != (doc, pos):
                gone |= {full[pos + k] for k in range(3) if at[0] != doc or pos + k >= at[1] + 3}
        left = [row for i, row in enumerate(rows) if i not in gone]
        out.append("\n".join("".join(unit for _, unit in group) for _, group in itertools.groupby(left, lambda row: row[0])))
    return out


def test_repeated_lines_go_as_by_brute_force(spark):
    random.seed(3)
    texts = ["\n".join(random.choices(["a", "b", " a", "c", "", "d"], k=random.randint(0, 14))) for _ in range(150)] + [LONG]
    texts += ["".join(random.choices(["a ", "b.  ", "c d e f! ", "\n", "  ", "g " * 13], k=random.randint(0, 40))) for _ in range(150)]
    frame = docs(spark, texts).union(docs(spark, [None]).withColumn("doc_id", F.lit(-1).cast("long")))
    got = lines.drop_repeated_lines(frame)
    assert got.columns == [*frame.columns, "lines_dropped"]
    rows = {r.doc_id: r for r in got.collect()}
    assert [rows[k].text for k in range(len(texts))] == without_repeats(texts)
    assert rows[-1].text is None and rows[-1].lines_dropped == 0 and rows[0].kept == "k"
    assert lines.drop_repeated_lines(frame.limit(0)).count() == 0


def test_passages_within_lines_go(spark):
    random.seed(5)

    def words(n):
        return " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(n))

    passage = " ".join(words(9) + "." for _ in range(6))
    texts = [f"{words(7)}. {passage} {words(8)}.", f"{words(5)}. {passage} {words(6)}.\n\n  {words(30)}", passage, words(60)]
    rows = lines.drop_repeated_lines(docs(spark, [*texts, texts[3]])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], texts[1].replace(passage + " ", ""), "", texts[3], ""]
    assert [r.lines_dropped for r in rows] == [0, 1, 1, 0, 1]


def test_components_equal_a_search(spark):
    random.seed(5)
    links = [(random.randint(0, 400), random.randint(0, 400)) for _ in range(260)] + [(k, k + 1) for k in range(1000, 1060)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in root.items() if x != r}


def test_near_copies_are_joined_and_others_are_not(spark):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{k}" for k in range(5000)]

    def text(n=200):
        return list(rng.choice(vocabulary, n))

    source, texts = text(), []
    for k in range(60):
        copy = list(source)
        copy[(k * 7) % 200] = f"edit{k}"
        texts.append(" ".join(copy))
    passage = text(100)
    texts += [" ".join(passage + text(100)) for _ in range(40)]
    texts += [texts[0].upper(), None, "", "...", "two words", "Two words.", LONG, LONG + " end"]
    got = {r.doc_id: r.group_id for r in near.near_copies(docs(spark, texts)).collect()}
    assert {got[k] for k in [*range(60), 100]} == {0}
    assert [got[k] for k in range(60, 100)] == list(range(60, 100))
    assert [got[k] for k in range(101, 108)] == [101, 102, 103, 104, 104, 106, 106]
    assert near.near_copies(docs(spark, texts).limit(0)).count() == 0


def test_similarity_follows_the_order():
    words = [f"w{k}" for k in range(100)]
    a, b = near.shingles(" ".join(words)), near.shingles(" ".join(words[50:] + words[:50]))
    assert near.aligned_similarity(a, a) == 1
    assert near.aligned_similarity(a, b) < 0.8
    assert len(np.unique(near.shingles("a " * 50))) == 46


@given(st.integers(1, 3000), st.binary(min_size=1, max_size=16))
@settings(max_examples=25, deadline=None)
def test_permutations_reach_every_number_once(size, key):
    permute = pseudonyms.Permutation(key)
    assert sorted(permute(k, size, "x") for k in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the card number has a right check digit, the second number has not.
    text = "mail ann.b7@example.org, +1 (375) 555-4393, 4207051279108084 1234567812345678, 10.1.2.3, 2001-02-30 2001-02-03"
    first, second, none, plain = (
        r.text for r in pseudonyms.replace_personal_data(docs(spark, [text, "x " + text, None, "CC BY 4.0, page 12"]), b"key").orderBy("doc_id").collect()
    )
    assert second == "x " + first and none is None and plain == "CC BY 4.0, page 12"
    assert re.fullmatch(r"mail [a-z]{3}\.[a-z]\d@example\.org, \+1 \(\d{3}\) \d{3}-\d{4}, 4\d{15} 1234567812345678, [\d.]+, 2001-02-30 \d{4}-\d\d-\d\d", first)
    card = re.search(r"4\d{15}", first)[0]
    assert card != "4207051279108084" and pseudonyms.luhn_digit(card[:-1]) == int(card[-1])
    assert "ann.b7" not in first and "555-4393" not in first and "10.1.2.3" not in first


def test_every_address_gets_a_pseudonym(spark):
    # Made-up addresses; the last has a number that is too high.
    found = ["233.254.104.120", "0.1.2.3", "255.255.255.255", "10.1.2.3", "256.1.2.3"]
    rows = pseudonyms.replace_personal_data(docs(spark, found), b"key").orderBy("doc_id").collect()
    assert [r.replaced for r in rows] == [1, 1, 1, 1, 0] and rows[4].text == found[4]
    assert all(r.text != t and max(map(int, r.text.split("."))) < 256 for r, t in zip(rows[:4], found[:4], strict=True))


def test_paths_have_the_best_score():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 6, 40)
    scores = rng.normal(size=(sizes.sum(), 3)) * 3
    path, at = languages.best_paths(scores, sizes, 2.0), 0
    for n in sizes:
        def value(p, at=at):
            return sum(scores[at + i, s] for i, s in enumerate(p)) - 2 * sum(a != b for a, b in itertools.pairwise(p))
        assert value(path[at : at + n]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=int(n)))))
        at += n


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    found = languages.document_languages(spark, folder).where("held_out").join(table, "doc_id").where("lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = languages.fit_languages(table)
    english, german = (table.where(f"lang = '{x}' AND n_chars > 900").first().text[:800] for x in ("en", "de"))
    rows = languages.label_languages(docs(spark, [english + " " + german, None, "", "12 !", LONG]), model).orderBy("doc_id").collect()
    assert [s.lang for s in rows[0].spans] == ["en", "de"] and abs(rows[0].spans[1].start - 801) < 40
    assert [(r.lang_pred, r.score) for r in rows[1:4]] == [("und", 0.0)] * 3
    assert languages.label_languages(docs(spark, ["a"]), languages.fit_languages(table.limit(0))).first().lang_pred == "und"


def test_quality_of_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (found.loc[found.quality == k, "score"].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.98 and (good >= 0.3).mean() > 0.98
    scored = quality.score_quality(docs(spark, [None, "", LONG]), quality.RuleEnsemble((), (), 0.0))
    assert {r.score for r in scored.collect()} == {0.5} and "rest" in scored.columns
    one_class = quality.fit_rules(docs(spark, ["a", "b"]), labels.select("doc_id", F.lit(1).alias("quality")))
    assert one_class.rules == () and one_class.intercept > 5


def test_texts_for_quality_rules_are_read_in_parallel(spark):
    # Each partition makes its own texts, so they differ only if each is read by a task of its own.
    texts = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 1 + 20 * spark_partition_id())").alias("text"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") >= 200).cast("int").alias("quality"))
    assert quality.fit_rules(texts, labels).rules


def test_the_longest_rule_wins():
    trie = urls.RuleTrie([urls.Rule("allow", "org", "/"), urls.Rule("block", "a.org", "/x/y"), urls.Rule("allow", "b.a.org", "/x/yz/")])
    found = {u: (r and r.host + r.path) for u in ("a.org/x/yq", "b.a.org/x/yz/", "b.a.org/x/yz", "ba.org/x/y", "org/", "com/", "org")
             for h, s, p in [u.partition("/")] for r in [trie.find(h, s + p)]}
    assert found == {"a.org/x/yq": "a.org/x/y", "b.a.org/x/yz/": "b.a.org/x/yz/", "b.a.org/x/yz": "a.org/x/y", "ba.org/x/y": "org/", "org/": "org/", "com/": None, "org": None}


def test_folds_are_fixed(spark):
    rows = spark.createDataFrame([(0,), (7,), (None,)], "doc_id long").select(fold(F.col("doc_id"), 5)).collect()
    import zlib
    assert [r[0] for r in rows] == [zlib.crc32(b"0") % 5, zlib.crc32(b"7") % 5, 0]
