"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.lines import drop_repeated_lines
from tarnwatch.llm.near import near_copies
from tarnwatch.llm.packing import pack_sequences
from tarnwatch.llm.pseudonyms import key_of, replace_personal_data
from tarnwatch.llm.quality import fit_rules, score_quality
from tarnwatch.llm.tables import packed, table, unpacked
from tarnwatch.session import scratch_path


USED = ["doc_id", "text"]


def _as_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """``df``, made from ``packed(docs, USED)``, with the columns of ``docs``; ``n_chars`` follows the text.

    Operators see doc_id and text alone, so no column that they add meets one
    of the documents' own.
    """
    added = {}
    if "n_chars" in docs.columns:
        added["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(df.select(*USED, "rest"), docs.columns, added).select(*[f"`{c}`" for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules, learned from the folder's labels, do not reject.

    Missing and empty texts are judged like all others; without documents the result is empty.
    """
    model = fit_rules(docs, table(spark, sf_dir, "labels"))
    return _as_documents(score_quality(packed(docs, USED), model).where("predicted = 1"), docs)


def drop_known_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that earlier ones have; a document of nothing else goes."""
    left = drop_repeated_lines(packed(docs, USED))
    return _as_documents(left.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S")), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    others = near_copies(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return _as_documents(replace_personal_data(packed(docs, USED), key_of(spark)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated lines", drop_known_passages),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents.  Each result is written under the session's shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    place = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
