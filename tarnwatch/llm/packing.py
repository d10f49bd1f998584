"""Packing token sequences of a fixed length, in order, with cuts where texts pause."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tarnwatch.llm.bpe import vocabulary_path
from tarnwatch.llm.tables import table
from tarnwatch.llm.words import SPECIAL, Remembered, pieces, words_of

END_ID = 2
LENGTH = 4096

# Costs in tokens of padding: a cut between sentences, and one within a sentence.
SENTENCE_CUT, WORD_CUT = 8, 64

# So many tokens are laid out at a time; the last sequence of each lot goes on into the next.
LOT = 64 * LENGTH

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@cache
def _encoder(path: str) -> tuple[Remembered[bytes], np.ndarray]:
    """Each piece's ids as little-endian 32-bit numbers; and for every id whether it ends a sentence."""
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    def encoded(piece: str) -> bytes:
        words = words_of(piece)
        if piece.isascii() and piece.isprintable() and words != [piece]:
            # The same words stand in other pieces too, with other marks or capitals.
            return b"".join([known[w] for w in words])
        ids: list[int] = []
        for word in words:
            ids += [tokenizer.token_to_id(word)] if word in SPECIAL else [t.id for t in model.tokenize(word)]
        return np.array(ids, dtype="<u4").tobytes()

    known = Remembered(encoded)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    stops = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    stops[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?") and t.endswith("</w>")]] = True
    return known, stops


def window_cuts(places: np.ndarray, costs: np.ndarray, length: int, last: bool) -> list[int]:
    """The cuts, of the ascending ``places`` from 0 on, with the least padding and cost.

    ``best[j]``, the cost of everything up to place j with a cut there, is the
    least ``best[i] + padding`` over all i that one sequence reaches back to.
    A queue keeps those i in ascending order of ``best[i] + places[i]``, as no
    other can become the least again, so each place enters and leaves it once.
    What follows the last cut is no full sequence yet; it costs nothing, or
    what ``tail`` says if no more tokens come.
    """
    at, cost = places.tolist(), costs.tolist()
    total = at[-1]
    value = [0] * len(at)
    before = [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        reach = at[j] - length
        while at[queue[0]] < reach:
            queue.popleft()
        i = before[j] = queue[0]
        # value[j] is best[j] + at[j], so the padding's own -at[j] cancels out.
        value[j] = here = value[i] + length + cost[j]
        while queue and value[queue[-1]] >= here:
            queue.pop()
        queue.append(j)
    ends = range(int(np.searchsorted(places, total - length)), len(at))
    end = min(ends, key=lambda i: value[i] - at[i] + (tail(total - at[i], length)[0] if last else 0))
    cuts = []
    while end:
        cuts.append(at[end])
        end = before[end]
    return cuts[::-1]


def tail(left: int, length: int) -> tuple[int, list[int]]:
    """The cost of ending with ``left`` tokens, and the sequences' lengths.

    One padded sequence, or one for each power of two in ``left``, which need no padding.
    """
    powers = [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]
    split = WORD_CUT * max(0, len(powers) - 1)
    padded = length - left if left else 0
    return (split, powers) if split < padded else (padded, [left] if left else [])


class _Packer:
    """Lays out the documents of one partition, in their order."""

    def __init__(self, stops: np.ndarray, length: int, first_id: int) -> None:
        self.stops, self.length, self.sequence = stops, length, first_id
        self.parts: list[tuple[Any, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        self.tokens = 0

    def add(self, doc_id: Any, ids: bytes) -> None:
        self.parts.append((doc_id, 0, len(ids) // 4, ids))
        self.tokens += len(ids) // 4

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join([p[3] for p in self.parts]), dtype="<u4")
        ends = np.cumsum([len(p[3]) // 4 for p in self.parts])
        costs = np.full(len(ids) + 1, WORD_CUT)
        open_cut = np.zeros(len(ids) + 1, dtype=bool)
        pauses = np.flatnonzero(self.stops[ids]) + 1
        costs[pauses], open_cut[pauses] = SENTENCE_CUT, True
        costs[ends], open_cut[ends] = 0, True
        open_cut[0], costs[0] = True, 0
        # Within a sentence that is long enough to leave much padding, cuts may fall anywhere at a regular step.
        step = max(1, self.length // 64)
        places = np.flatnonzero(open_cut)
        for k in np.flatnonzero(np.diff(places) > 2 * step):
            open_cut[places[k] + step : places[k + 1] : step] = True
        places = np.flatnonzero(open_cut)
        return places, costs[places]

    def lay_out(self, last: bool) -> pd.DataFrame:
        places, costs = self._places()
        cuts = window_cuts(places, costs, self.length, last)
        if last:
            done = cuts[-1] if cuts else 0
            for size in tail(self.tokens - done, self.length)[1]:
                done += size
                cuts.append(done)
        rows: list[tuple] = []
        parts = deque(self.parts)
        at = 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, start, total, ids = parts.popleft()
                size = min(len(ids) // 4, cut - at)
                rows.append((doc_id, start, size, zlib.crc32(ids[: 4 * size]), total, self.sequence, offset))
                if 4 * size < len(ids):
                    parts.appendleft((doc_id, start + size, total, ids[4 * size :]))
                at += size
                offset += size
            self.sequence += 1
        self.parts = list(parts)
        self.tokens -= at
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def pack_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Every document's tokens, with an end token, in sequences of at most ``length`` tokens.

    Returns a row per piece of a document: where in the document it starts,
    its length and checksum, the document's tokens, and its place in the
    sequence.  Documents keep the order of the input.  Cuts lie between
    documents, else between sentences, unless that would leave much padding.
    A missing or empty text is its end token alone; repeated rows are packed
    each for itself.  Every partition is packed by one task on its own and no
    row is moved; its last tokens are split at powers of two, which need no padding.
    """
    path = vocabulary_path(vocabulary)
    end = np.array([END_ID], dtype="<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, stops = _encoder(path)
        packer = _Packer(stops, length, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                packer.add(None if pd.isna(doc_id) else int(doc_id), b"".join(map(known.__getitem__, pieces(text or ""))) + end)
                if packer.tokens >= LOT:
                    yield packer.lay_out(last=False)
        if packer.tokens:
            yield packer.lay_out(last=True)

    return docs.select("doc_id", "text").mapInPandas(packed, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in sequences of 4096 tokens."""
    return pack_sequences(table(spark, folder, "documents"))
