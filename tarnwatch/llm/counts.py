"""Token counts of texts of any length, from overlapping chunks that are spliced where both agree."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tarnwatch.llm.tables import packed, table, unpacked
from tarnwatch.llm.words import Remembered

CHUNK = 16_384
OVERLAP = 256
LIMIT = 1024

# Where a single blank follows a word, a new word begins, whatever stands around them.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")

# The vocabulary's pattern for words: contractions, letters, digits, other marks, blanks.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# It is used on Latin letters, where all versions of Unicode agree on what a letter is.
_LATIN = "\u0250"

# Longer stretches without a blank between words are cut by the vocabulary's own library.
_LONG = 64


class Chunk:
    """A stretch of text encoded on its own: where its words end in the whole text, and how many tokens end there."""

    def __init__(self, start: int, lengths: list[int], counts: list[int]) -> None:
        self.ends = list(accumulate(lengths, initial=start))
        self.tokens = list(accumulate(counts, initial=0))

    def up_to(self, end: int) -> int:
        return self.tokens[bisect_left(self.ends, end)]


class TokenCounter:
    """Counts a text's tokens as the vocabulary's library does.

    A word (contraction, letters, digits, marks or blanks) is encoded without
    regard to its neighbours, and where it ends depends on the text after its
    start alone.  Two facts follow for two chunks that overlap.  The left one
    is right up to ``margin`` characters before its end, since nothing looks
    further ahead than a special token is long.  And if a word starts at the
    same place in both, then the right one is right from there on.
    """

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer = tokenizer
        self.chunk = chunk
        self.margin = max([4, *map(len, special)])
        self.overlap = max(overlap, 2 * self.margin)
        self.marks = tuple({s[:2] for s in special})
        self.words: Remembered[int] = Remembered(lambda word: len(self._encoded(word)), 500_000)
        self.stretches: Remembered[int] = Remembered(self._count, 1_000_000)

    def _encoded(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _count(self, stretch: str) -> int:
        if stretch[1:].isalpha():
            return len(self._encoded(stretch))
        plain = max(stretch, default="") < _LATIN and stretch.replace("\n", "").isprintable()
        if plain and not any(mark in stretch for mark in self.marks):
            return sum(map(self.words.__getitem__, _WORD.findall(stretch)))
        return len(self._encoded(stretch))

    def _cut(self, stretch: str) -> tuple[list[int], list[int]]:
        """Lengths and token counts of the words in a long stretch, by the library's offsets."""
        encoded = self._encoded(stretch)
        starts = [k for k, word in enumerate(encoded.word_ids) if k == 0 or word != encoded.word_ids[k - 1]]
        places = [encoded.offsets[k][0] for k in starts[1:]]
        # Blanks at a cut belong together with what follows, which may lie in the next chunk.
        kept = [(p, k) for p, k in zip(places, starts[1:], strict=True) if not stretch[p - 1].isspace()]
        cuts = [0, *(p for p, _ in kept), len(stretch)]
        tokens = [0, *(k for _, k in kept), len(encoded)]
        return [b - a for a, b in zip(cuts, cuts[1:])], [b - a for a, b in zip(tokens, tokens[1:])]

    def _chunk(self, text: str, start: int, stop: int) -> Chunk:
        lengths: list[int] = []
        counts: list[int] = []
        for stretch in _BETWEEN_WORDS.split(text[start:stop]):
            if len(stretch) <= _LONG:
                lengths.append(len(stretch))
                counts.append(self.stretches[stretch])
            else:
                more_lengths, more_counts = self._cut(stretch)
                lengths += more_lengths
                counts += more_counts
        return Chunk(start, lengths, counts)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return sum(map(self.stretches.__getitem__, _BETWEEN_WORDS.split(text)))
        total = done = 0
        stop = self.chunk
        left = self._chunk(text, 0, stop)
        while stop < len(text):
            start, overlap = stop - self.overlap, self.overlap
            right_stop = min(start + self.chunk, len(text))
            right = self._chunk(text, start, right_stop)
            while (place := self._common(left, right, start, stop)) is None:
                # No word starts in the overlap, so both chunks reach further.
                overlap *= 2
                stop = min(start + overlap, len(text))
                left = self._chunk(text, done, stop)
                if stop == len(text):
                    return total + left.tokens[-1]
                if stop > right_stop - self.overlap:
                    right_stop = min(stop + self.chunk, len(text))
                    right = self._chunk(text, start, right_stop)
            total += left.up_to(place) - left.up_to(done)
            left, done, stop = right, place, right_stop
        return total + left.tokens[-1] - left.up_to(done)

    def _common(self, left: Chunk, right: Chunk, start: int, stop: int) -> int | None:
        """The first place where both chunks start a word and the left one is sure of it."""
        first = bisect_right(left.ends, start + self.margin)
        known = left.ends[first : bisect_right(left.ends, stop - self.margin)]
        if not known:
            return None
        there = set(right.ends[bisect_left(right.ends, known[0]) : bisect_right(right.ends, known[-1])])
        return next((end for end in known if end in there), None)


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(Tokenizer.from_file(path))


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole ``text``.

    Counts equal those of the vocabulary file's own library without template
    tokens, truncation and padding; special tokens that stand in a text count
    as one.  A missing or empty text has none.  Long texts are encoded in
    chunks, so memory stays bounded however long a text is.  Repeated rows
    come back as often as they came.  An input column ``n_tokens`` is replaced.
    The vocabulary file must lie at the same path on every executor.
    """
    path = vocabulary_path(vocabulary)

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for texts in batches:
            yield pd.Series([counter.count(text or "") for text in texts], dtype="int64")

    keyed = packed(docs, ["text"]).withColumn("n_tokens", F.pandas_udf(counted, "long")("text"))
    return unpacked(keyed, docs.columns, {"n_tokens": F.col("n_tokens")})


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document of the folder, and whether it is longer than a context of 1,024 tokens."""
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
