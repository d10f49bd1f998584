"""Passages that repeat at once, over and over: runs of words with a period, and texts without their echoes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnwatch.llm.tables import packed, unpacked

MIN_WORDS = 12
# Texts are worked on together until they hold so many characters; a longer text is alone.
BLOCK_CHARS = 2_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("text", pa.string())])


class Factors:
    """A dictionary of basic factors: for each power of two, equal names for equal stretches of that many words.

    ``names[k][i]`` names the ``2**k`` words from place i on.  A stretch that
    stands nowhere else has no name (-1); nor has a longer one that begins or
    ends with it, so the levels soon hold few places.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.names = [words]
        base = max(len(words), int(words.max(initial=0)) + 1)
        places = np.flatnonzero(np.bincount(words)[words] > 1)
        while len(places):
            half, before = 1 << (len(self.names) - 1), self.names[-1]
            places = places[places + half < len(words)]
            first, second = before[places].astype(np.int64), before[places + half]
            both = (first >= 0) & (second >= 0)
            places, pairs = places[both], (first * base + second)[both]
            _, names, sizes = np.unique(pairs, return_inverse=True, return_counts=True)
            again = sizes[names] > 1
            places, names = places[again], names[again]
            if len(places):
                level = np.full(len(words), -1, np.int32)
                level[places] = names
                self.names.append(level)

    def same(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the stretches of this level at ``a`` and ``b`` are equal; past the end, none is."""
        names, last = self.names[level], len(self.names[level]) - 1
        found = names[np.minimum(a, last)]
        return (found >= 0) & (found == names[np.minimum(b, last)]) & (b <= last)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        done = np.zeros_like(a)
        for level in range(len(self.names) - 1, -1, -1):
            done += self.same(level, a + done, b + done).astype(a.dtype) << level
        return done


def _stretches(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...`` of each stretch, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - (ends - sizes), sizes)


def _proposals(words: np.ndarray, names: np.ndarray, least: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal stretches ``least`` to ``limit - 1`` words apart whose words before them differ.

    The occurrences of a stretch that lie close together form arithmetic
    progressions, and within one the word before is always the same.  So
    occurrences are walked through in blocks with the same word before, of
    which few lie within reach, and pairs inside a progression never come up.
    """
    places = np.flatnonzero(names >= 0)
    places = places[np.argsort(names[places], kind="stable")]
    key = names[places].astype(np.int64) * (len(words) + limit) + places
    before = words[places - 1]
    new = np.ones(len(places), bool)
    new[1:] = (names[places[1:]] != names[places[:-1]]) | (before[1:] != before[:-1])
    starts = np.append(np.flatnonzero(new), len(places))
    block_end = starts[np.cumsum(new)] if len(places) else starts
    at = np.searchsorted(key, key + least)
    stop = np.searchsorted(key, key + limit)
    who = np.flatnonzero(at < stop)
    at = at[who]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(who):
        end = np.minimum(block_end[at], stop[who])
        other = before[at] != before[who]
        sizes = (end - at)[other]
        found.append((np.repeat(places[who[other]], sizes), places[_stretches(at[other], sizes)]))
        more = end < stop[who]
        who, at = who[more], end[more]
    if not found:
        return places[:0], places[:0]
    left = np.concatenate([a for a, _ in found])
    return left, np.concatenate([b for _, b in found]) - left


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``words``, in order of start and period.

    A run is a stretch of at least ``min_words`` words, twice its smallest
    period or more, that no neighbour extends.  Let its period be between
    ``m`` and ``2 m``, with ``m`` a power of two.  Then its first ``m`` words
    stand there again one period later, and the words before the two differ;
    so the pairs of level ``m`` propose every run's start and period.  Where a
    multiple of the period proposes the same run, the smallest counts.

    Words are numbers from 0 on; the last one must be unlike all others.
    """
    if min_words < 7:
        raise ValueError("min_words must be at least 7")
    factors = Factors(words)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for level in range(2, len(factors.names)):
        m = 1 << level
        start, period = _proposals(words, factors.names[level], 1 if level == 2 else m, 2 * m)
        # The second half of the period must come again as well.
        rest = np.maximum(period - m, 0)
        again = factors.same(level, start + rest, start + rest + period)
        starts.append(start[again])
        periods.append(period[again])
    start, period = np.concatenate(starts), np.concatenate(periods)
    length = period + factors.common(start, start + period)
    long_enough = length >= np.maximum(min_words, 2 * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _found(texts: Sequence[str | None], min_words: int) -> pa.Array:
    """``FOUND`` for each text, worked out for all of them together."""
    numbers: list[int] = []
    all_words: list[bytes] = []
    firsts = [0]
    free = count()
    for text in texts:
        own: defaultdict[bytes, int] = defaultdict(free.__next__)
        words = (text or "").encode().split()
        numbers += map(own.__getitem__, words)
        numbers.append(next(free))
        all_words += words
        all_words.append(b"")
        firsts.append(len(numbers))
    # Each text has numbers of its own, so nothing is found across texts.
    start, length, period = find_runs(np.array(numbers, np.int32), min_words)
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    echoed = np.cumsum(edges) > 0
    cuts = np.searchsorted(start, firsts)
    collapsed: list[str | None] = []
    for k, text in enumerate(texts):
        a, b = firsts[k], firsts[k + 1] - 1
        if text is None or cuts[k] == cuts[k + 1]:
            collapsed.append(text)
        else:
            collapsed.append(b" ".join([all_words[a + i] for i in np.flatnonzero(~echoed[a:b])]).decode())
    own_start = start - np.repeat(np.array(firsts[:-1], np.int64), np.diff(cuts))
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (own_start, length, period)], fields=list(RUN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(collapsed, pa.string())], fields=list(FOUND))


def drop_echoes(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Texts without the echoes in their runs, and ``runs``: all runs of words that repeat with a period.

    Words are what stands between ASCII white space.  A run is a stretch of
    ``min_words`` words or more, and of two periods or more, in which each word
    equals the one a period later; it reaches as far as that holds, and its
    period is the smallest there is.  Words that any run holds after its first
    period go.  A text that loses words has one blank between the others; all
    other texts, empty and missing ones too, come back as they are, with no
    runs.  Repeated rows come out alike.

    Returns the input's columns, with the new text, and ``runs``, an array of
    start (number of the first word, from 0 on), length and period, by start
    and period.  An input column ``runs`` is replaced.
    """

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts: list[pa.Array] = []
            block: list[str | None] = []
            size = 0
            for text in batch.to_pylist():
                if block and size + len(text or "") > BLOCK_CHARS:
                    parts.append(_found(block, min_words))
                    block, size = [], 0
                block.append(text)
                size += len(text or "")
            parts.append(_found(block, min_words))
            yield pa.concat_arrays(parts)

    schema = "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    keyed = packed(docs, ["text"]).withColumn("found", F.arrow_udf(found, schema)("text"))
    return unpacked(keyed.select("rest", "found.text", "found.runs"), docs.columns, {"runs": F.col("runs")})


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs, the longest one, and digests of all runs and of the text that is left."""
    found = drop_echoes(docs.select("doc_id", "text"))
    # Of equally long runs the first counts, then the one with the smaller period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.n").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("longest.n * 1000 div -longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )
