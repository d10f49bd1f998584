"""BPE encoding by an automaton compiled from the merge list, and decoding by its arcs' labels."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.tables import table
from tarnwatch.llm.words import Remembered, pieces, words_of

WORD_END = "</w>"


class MergeAutomaton:
    """A deterministic automaton over tokens that accepts a word's BPE encoding and no other way to spell the word.

    A state is the token read last.  At first the tokens are single letters and
    every state has an arc for each of them.  Then one gadget per merge, in the
    order of the list, changes the automaton for ``u v -> w``:

    * ``u`` loses its arc for ``v``, since the two would have been merged;
    * every state with an arc for ``u`` gets one for ``w``, which begins with ``u``;
    * the new state ``w`` gets the arcs that ``v``, its end, has at that time.

    Written out, the arcs of a large vocabulary would be billions.  So the
    gadgets are kept as three tables (when a token came, from what, and which
    arcs were taken away when), and ``_arc`` works out an arc the first time it
    is needed, undoing gadgets from the last one back.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[tuple[str, str]], special: dict[str, int]) -> None:
        self.labels = {i: t for t, i in vocabulary.items()} | {i: t for t, i in special.items()}
        self.special = special
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(WORD_END)}
        self.final = {t.removesuffix(WORD_END): i for t, i in vocabulary.items() if t.endswith(WORD_END)}
        # How long a token can be by its first two letters, so that few lengths are tried.
        self.longest: dict[str, int] = {}
        for token in self.inner:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.came: dict[int, int] = {}
        self.made_of: dict[int, tuple[int, int]] = {}
        self.taken: dict[tuple[int, int], int] = {}
        for time, (u, v) in enumerate(merges):
            pair = vocabulary[u], vocabulary[v]
            token = vocabulary[u + v]
            self.taken[pair] = time
            self.came[token] = time
            self.made_of[token] = pair
        self.arcs: dict[tuple[int, int], bool] = {}

    @classmethod
    def from_file(cls, path: str) -> MergeAutomaton:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})

    def _arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, as all gadgets together leave it."""
        until = len(self.came)
        while True:
            if self.taken.get((state, token), until) < until:
                return False
            here, there = self.came.get(state, -1), self.came.get(token, -1)
            if here < 0 and there < 0:
                return True
            # The later of the two is taken apart; of equal merges the one on the right came later.
            if here > there:
                state, until = self.made_of[state][1], here
            else:
                token, until = self.made_of[token][0], there + 1

    def allows(self, state: int, token: int) -> bool:
        key = (state, token)
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= 1_000_000:
                self.arcs.clear()
            known = self.arcs[key] = self._arc(state, token)
        return known

    def _step(self, word: str, at: int, stop: int, state: int | None, dead: set[int]) -> tuple[int, int] | None:
        """The longest arc of ``state`` that spells ``word`` from ``at`` to ``stop`` at most, and where it leads."""
        if stop == len(word):
            token = self.final.get(word[at:])
            if token is not None and (state is None or self.allows(state, token)):
                return token, stop
            stop -= 1
        for end in range(min(stop, at + self.longest.get(word[at : at + 2], 1)), at, -1):
            token = self.inner.get(word[at:end])
            if token is not None and end not in dead and (state is None or self.allows(state, token)):
                return token, end
        return None

    def encode(self, word: str) -> list[int]:
        """The ids on the one accepted path that spells ``word``, which has a letter at least.

        A place in the word can be reached in one way only, so a place from
        which no arc leads on is never tried again.
        """
        if word in self.special:
            return [self.special[word]]
        ids: list[int] = []
        cuts = [0]
        stop = end = len(word)
        dead: set[int] = set()
        while cuts[-1] < end:
            step = self._step(word, cuts[-1], stop, ids[-1] if ids else None, dead)
            if step:
                ids.append(step[0])
                cuts.append(step[1])
                stop = end
            elif ids:
                ids.pop()
                dead.add(stop := cuts.pop())
                stop -= 1
            else:
                raise ValueError(f"a letter of {word!r} is not in the vocabulary")
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The labels of the ids' arcs, joined by spaces, as a vocabulary without a decoder is read."""
        return " ".join([self.labels[i] for i in ids])


@cache
def _pieces_of(path: str) -> Remembered[tuple[str, str]]:
    """For each piece of text: its ids in decimal and its decoded text; '' for a piece without words."""
    automaton = MergeAutomaton.from_file(path)

    def encoded(piece: str) -> tuple[str, str]:
        words = words_of(piece)
        if piece.isascii() and piece.isprintable() and words != [piece]:
            # The same words stand in other pieces too, with other marks or capitals.
            parts = [known[w] for w in words]
            return " ".join([i for i, _ in parts]), " ".join([t for _, t in parts])
        ids = [i for word in words for i in automaton.encode(word)]
        return " ".join(map(str, ids)), automaton.decode(ids)

    known = Remembered(encoded, 400_000)
    return known


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """The ``rest`` of each row with ``ids`` (decimal, joined by spaces), ``n_tokens`` and ``decoded``.

    The ids are those of the vocabulary file's own library, without template
    tokens; ``decoded`` is their way back.  A missing or empty text has no
    tokens.  The file must lie at the same path on every executor.
    """
    return _with_tokens(docs, vocabulary, text_col, "ids string, n_tokens long, decoded string", False)


def _with_tokens(docs: DataFrame, vocabulary: str | None, text_col: str, schema: str, digests: bool) -> DataFrame:
    path = vocabulary_path(vocabulary)

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _pieces_of(path)
        for texts in batches:
            rows = []
            for text in texts:
                found = list(map(known.__getitem__, pieces(text or "")))
                ids = " ".join([i for i, _ in found if i])
                decoded = " ".join([t for i, t in found if i])
                n = ids.count(" ") + 1 if ids else 0
                if digests:
                    rows.append((hashlib.sha256(ids.encode()).hexdigest(), n, hashlib.sha256(decoded.encode()).hexdigest()))
                else:
                    rows.append((ids, n, decoded))
            yield pd.DataFrame(rows, columns=["ids", "n_tokens", "decoded"])

    return docs.withColumn("tokens", F.pandas_udf(encoded, schema)(F.col(text_col)))


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encode_texts`` reduced to digests where the texts are, so that no row carries its tokens."""
    return _with_tokens(
        docs.select("doc_id", "text"), vocabulary, "text", "ids string, n_tokens long, decoded string", True
    ).select(
        "doc_id",
        F.col("tokens.n_tokens").alias("n_tokens"),
        F.col("tokens.ids").alias("ids_sha256"),
        F.col("tokens.decoded").alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document of the folder."""
    return token_digests(table(spark, folder, "documents"))
