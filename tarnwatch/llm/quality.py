"""Text quality by a sparse ensemble of rules, compiled into one Spark expression."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.samples import bounded_sample, fold
from tarnwatch.llm.tables import packed, table, unpacked

KEEP_FROM = 0.3

STATISTICS = (
    "words", "word_length", "distinct_share", "repeat_share", "capital_share", "mark_share", "bar_share",
    "digit_share", "line_words", "stop_share",
)


def with_statistics(df: DataFrame) -> DataFrame:
    """``df`` with the columns ``STATISTICS`` over the whole ``text``; all are 0 for a missing or empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.col("word_list")
    n = F.greatest(F.size(words), F.lit(1)).cast("double")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    values = {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / n,
        "distinct_share": F.size(F.array_distinct(words)) / n,
        "repeat_share": count(r"(?<!\S)(\S++)(?= \1(?!\S))") / n,
        "capital_share": count(r"\p{Lu}") / length,
        "mark_share": count(r"[^\p{L}\p{N}\s.,|]") / n,
        "bar_share": count(r"\|") / n,
        "digit_share": count(r"[0-9]") / length,
        "line_words": n / (count(r"\n") + 1),
        "stop_share": count(r"[.]") / n,
    }
    # Out of a generator, they are worked out once for each text: Spark moves no later filter or sum below it.
    return (
        df.withColumn("word_list", F.array_remove(F.split(text, r"\s+"), ""))
        .select(*df.columns, F.inline(F.array(F.struct(*[values[name].alias(name) for name in STATISTICS]))))
    )


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    limit: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic score: ``intercept`` and the ``weights`` of the rules that hold."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """The score as an expression over the columns ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(_all(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _all(rule: Rule) -> Column:
    holds = rule[0].holds()
    for condition in rule[1:]:
        holds = holds & condition.holds()
    return holds


def tree_rules(description: str, names: Sequence[str]) -> list[Rule]:
    """Every path of every tree in a forest's printed form, from the root to an inner node or a leaf, as a rule."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [c for c in path if c[0] < depth]
            path.append((depth, Condition(names[int(found[2])], found[3] == ">", float(found[4]))))
            rules[_merged([c for _, c in path])] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def _merged(path: list[Condition]) -> Rule:
    """The path with only the tightest limit for each statistic and side, in a fixed order."""
    limits: dict[tuple[str, bool], float] = {}
    for c in path:
        side = (c.statistic, c.above)
        tighter = max if c.above else min
        limits[side] = tighter(limits.get(side, c.limit), c.limit)
    return tuple(Condition(name, above, limit) for (name, above), limit in sorted(limits.items()))


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = 10_000, penalty: float = 0.002) -> RuleEnsemble:
    """Rules from a shallow forest, weighted by a logistic regression whose lasso ``penalty`` drops most of them.

    ``labels`` has ``doc_id`` and ``quality``; rows with a missing value teach
    nothing.  At most about ``rows`` labelled documents are used, so the model
    is fitted in a single partition and is the same on every cluster.  If all of
    them have one label, the score is that label's share for every text.
    """
    known = bounded_sample(labels.select("doc_id", "quality").dropna(), "doc_id", rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    data = (
        with_statistics(texts.select(F.col("quality").cast("double").alias("label"), "text"))
        .select("label", *STATISTICS)
        .repartition(1)
        .sortWithinPartitions("label", *STATISTICS)
        .checkpoint()
    )
    good, count = data.agg(F.sum("label"), F.count("label")).first()
    if not count or good in (0, count):
        share = min(max((good or 0) / count if count else 0.5, 1e-6), 1 - 1e-6)
        return RuleEnsemble((), (), math.log(share / (1 - share)))
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(data)
    forest = RandomForestClassifier(
        numTrees=10, maxDepth=3, maxBins=64, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=7
    ).fit(assembled)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    held = data.select("label", F.array(*[_all(r).cast("double") for r in rules]).alias("held"))
    features = held.select("label", array_to_vector(F.col("held")).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(features)
    used = [(r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w]
    return RuleEnsemble(tuple(r for r, _ in used), tuple(w for _, w in used), float(model.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """The input's columns with ``score``, from 0 to 1, and ``predicted``, 1 from ``KEEP_FROM`` on.

    Every row gets a score, those with missing, empty and very long texts too.
    An input column of either name is replaced.
    """
    rows = packed(docs, [c for c in ("doc_id", "text") if c in docs.columns])
    scored = with_statistics(rows).withColumn("score", model.score())
    return unpacked(
        scored.drop(*STATISTICS), docs.columns, {"score": F.col("score"), "predicted": (F.col("score") >= KEEP_FROM).cast("int")}
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of the folder, learned from the labels in four of the five folds of its ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_rules(docs, table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
