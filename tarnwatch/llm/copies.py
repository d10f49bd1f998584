"""Exact duplicates of documents, found by a stream that remembers every text it has seen."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.tables import table
from tarnwatch.session import checkpoint_root, join_path, scratch_path

# State in RocksDB, whose files take only the room they need: each shuffle partition has its own store.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
), groups AS (
    SELECT text, min(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts JOIN groups USING (text)
"""


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    for name, value in ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; a missing text is empty.

    Single spaces already are what they become, so the pattern passes over them.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember(
    stream: DataFrame,
    checkpoint: str,
    locator: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> None:
    """Feed all documents that have arrived to the stream's state, and stop.

    The state holds a row per distinct text, for good: its digest, the smallest
    ``doc_id`` seen with it, where that document's content lies (``locator``, a
    column of the stream) and how many rows had it.  It lives in RocksDB, on
    the executors' disks, with its changes in ``checkpoint``, a shared folder: a run that is
    called again, or that has lost executors, goes on from there.
    """
    spark = stream.sparkSession
    place = F.col(locator) if locator else F.lit(None).cast("string")
    seen = stream.select(
        digest(normalised(F.col("text"))).alias("digest"), F.struct(F.col("doc_id"), place.alias("locator")).alias("row")
    )
    state = seen.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    with _state_on_disk(spark):
        query = (
            state.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def remembered(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state of ``remember``, read once: digest, keep_id, locator, n."""
    checkpoint_root(spark)
    with _state_on_disk(spark):
        state = spark.read.format("statestore").load(checkpoint)
        first, n = state.schema["value"].dataType.names
        value = F.col("value")
        return state.select(
            F.col("key.digest").alias("digest"),
            value[first]["doc_id"].alias("keep_id"),
            value[first]["locator"].alias("locator"),
            value[n].alias("n"),
        ).checkpoint()


def mark_copies(
    docs: DataFrame, state: DataFrame, locator: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Which row stays for every document, by the state that a stream over them has left.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are equal
    when they are after ``normalised``; missing texts equal empty ones.  A hit,
    a document whose digest the state has from another row, counts only once
    its whole text has been compared with the text of the row that stays.
    Should two texts share a digest, all rows with that digest are grouped by
    their texts instead.  Rows that repeat both doc_id and text of the row that
    stays are all marked as kept; a missing doc_id counts as the smallest.
    """
    place = F.col(locator) if locator else F.lit(None).cast("string")
    texts = docs.select("doc_id", place.alias("locator"), normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    several = state.where("n > 1")
    hits = texts.join(several.select("digest", "keep_id", F.col("locator").alias("at")), "digest").checkpoint()
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("locator").eqNullSafe(F.col("at"))
    kept_texts = hits.where(stays).groupBy("digest").agg(F.first("text").alias("kept_text"))
    clashes = (
        hits.where(~stays).join(kept_texts, "digest").where("text != kept_text").select("digest").distinct()
    ).checkpoint()

    known = state.select("digest", "keep_id", F.col("n").alias("group_size"))
    narrow = texts.select("doc_id", "digest", sha256(F.col("text")).alias("text_sha256"))
    if clashes.isEmpty():
        marked = narrow.join(known, "digest")
    else:
        apart = texts.join(clashes, "digest", "left_semi").withColumn("text_sha256", sha256(F.col("text")))
        groups = apart.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        columns = ["doc_id", "text_sha256", "keep_id", "group_size"]
        marked = (
            narrow.join(clashes, "digest", "left_anti").join(known, "digest").select(columns)
            .unionByName(apart.join(groups, ["digest", "text"]).select(columns))
        )
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays, and its group's size, for every document of the folder."""
    docs = table(spark, folder, "documents")
    # As a pattern, the name fits a table of one file as well as a folder of files.
    stream = spark.readStream.schema(docs.schema).parquet(join_path(folder, "documents.parquet*"))
    checkpoint = scratch_path(spark, "texts-seen")
    file_name = F.col("_metadata.file_name").alias("file_name")
    remember(stream.select("doc_id", "text", file_name), checkpoint, "file_name")
    return mark_copies(docs.select("doc_id", "text", file_name), remembered(spark, checkpoint), "file_name")
