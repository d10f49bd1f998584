"""Passages that repeat across documents, found by overlapping windows of three short lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnwatch.llm.tables import packed, table, unpacked

WINDOW = 3

# The next unit of a line: 4 to 12 words up to the first end of a sentence, else 12 words, else what is left.
UNIT = r"(?s)\s*+(?:(?:\S++\s++){3,11}?\S*[.!?]\s++|(?:\S++\s++){12})|.+"


def _units(text: Column) -> Column:
    """The text's lines, long ones cut into units: each unit with the index of its line."""

    def cut(line: Column, i: Column) -> Column:
        pieces = F.when(line == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(line, F.lit(UNIT), F.lit(0)))
        return F.transform(pieces, lambda piece: F.struct(i.alias("line"), piece.alias("piece")))

    return F.flatten(F.transform(F.split(text, "\n", -1), cut))


def _bare(unit: Column) -> Column:
    return F.btrim(unit["piece"], F.lit(" \t\r"))


def _joined(units: Column) -> Column:
    """The text of ``units``, with a line break wherever the line changes."""

    def after_break(unit: Column, k: Column) -> Column:
        same_line = (k == 0) | (F.get(units, k - 1)["line"] == unit["line"])
        return F.when(same_line, unit["piece"]).otherwise(F.concat(F.lit("\n"), unit["piece"]))

    return F.array_join(F.transform(units, after_break), "")


def _worked_out(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column out of a generator, which Spark works out once for each row, not again for each item of a later array."""
    return df.select(*df.columns, F.inline(F.array(F.struct(value.alias(name)))))


def line_windows(docs: DataFrame) -> DataFrame:
    """Each three consecutive units of each text that are not blank: doc (its key), pos, and the window's hash w0, w1."""

    def hashed(unit: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(1), _bare(unit)).alias("a"), F.xxhash64(F.lit(2), _bare(unit)).alias("b"))

    n = F.greatest(F.size("units") - (WINDOW - 1), F.lit(0))
    shifted = [F.slice("units", k + 1, n).alias(f"u{k}") for k in range(WINDOW)]
    full = F.filter(_units(F.col("text")), lambda unit: _bare(unit) != "")
    return (
        docs.select("doc", F.transform(full, hashed).alias("units"))
        .select("doc", F.posexplode(F.arrays_zip(*shifted)))
        .select("doc", "pos", *[F.xxhash64(*[F.col(f"col.u{k}.{h}") for k in range(WINDOW)]).alias(w) for h, w in (("a", "w0"), ("b", "w1"))])
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Texts without the passages that an earlier document, or an earlier place in the same text, already has.

    Lines are cut into units of at most 12 words, at ends of sentences where
    there are any, so a passage is also found within a line.  Every three
    consecutive units form a window; blank lines do not count and stay where
    they are.  Of windows with the same units, the first by doc_id and place
    stays; the units that the later ones cover go, overlapping ones together.
    So each different unit is left at least where it first stands, and a single
    repeated unit between others is no passage.  Texts with fewer than three
    units, empty and missing ones come back as they are, as does every text
    without a repeated window.  Rows that repeat both doc_id and text count as
    one document and come out alike.

    Returns the input's columns, with the new text, and ``lines_dropped``, the
    number of lines that went as a whole or in part.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    keyed = packed(docs, ["doc_id", "text"]).withColumn("doc", key)
    # One shuffle brings equal windows together, in order; each then sees the first of them.
    equal = Window.partitionBy("w0", "w1").orderBy("doc", "pos")
    windows = line_windows(keyed).withColumn("first", F.first(F.struct("doc", "pos")).over(equal))
    same_doc = F.col("doc") == F.col("first.doc")
    later = windows.where(~(same_doc & (F.col("pos") == F.col("first.pos"))))
    # Where a window overlaps its own first place, as in a run of equal lines, that place stays whole.
    covered = F.array_compact(
        F.array(*[F.when(~(same_doc & (F.col("pos") + k < F.col("first.pos") + WINDOW)), F.col("pos") + k) for k in range(WINDOW)])
    )
    dropped = (
        later.select("doc", F.explode(covered).alias("pos"))
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    joined = keyed.join(dropped.withColumnRenamed("doc", "cut"), F.col("doc") == F.col("cut"), "left")
    found = _worked_out(joined, "units", F.when(F.col("dropped").isNotNull(), _units(F.col("text"))))
    # Windows count the units that are not blank; ``places`` has where those stand among all units.
    places = F.filter(F.transform("units", lambda unit, i: F.when(_bare(unit) != "", i)), lambda i: i.isNotNull())
    found = _worked_out(found, "places", places)
    found = _worked_out(found, "gone", F.transform("dropped", lambda pos: F.get(F.col("places"), pos)))
    left = F.array_except(F.sequence(F.lit(0), F.size("units") - 1), F.col("gone"))
    done = _worked_out(found, "left", F.when(F.col("gone").isNotNull(), F.transform(left, lambda i: F.get(F.col("units"), i))))
    lines_dropped = F.size(F.array_distinct(F.transform("gone", lambda i: F.get(F.col("units"), i)["line"])))
    return unpacked(
        done.select(
            "doc_id",
            F.when(F.col("left").isNull(), F.col("text")).otherwise(_joined(F.col("left"))).alias("text"),
            "rest",
            F.coalesce(lines_dropped, F.lit(0)).alias("dropped"),
        ),
        [c for c in docs.columns if c != "lines_dropped"],
        {"lines_dropped": F.greatest(F.col("dropped"), F.lit(0))},
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder without the passages that earlier ones have."""
    return drop_repeated_lines(table(spark, folder, "documents"))
