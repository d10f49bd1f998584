"""The languages of texts: scores per word, and the likeliest sequence of spans over them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.samples import bounded_sample, fold
from tarnwatch.llm.tables import table

# The first code point of each stretch of one script, in order; letters between them belong to the one before.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Other Indic"), (0x0E00, "Thai"), (0x0E80, "Other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Other"), (0x2C60, "Latin"), (0x2C80, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"),
    (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Other"), (0x20000, "Han"),
)
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])

# Letters are counted by themselves with both neighbours, in so many cells.
CELLS = 1 << 16

# How much likelier, as a logarithm, another language must make a stretch before a span ends: twice this.
SWITCH = 12.0

# Texts are put together up to so many characters at a time, to bound the arrays made of them.
CHARACTERS = 1_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class Words:
    """The words of some texts laid end to end: where each starts and ends, its text, script and the cells of its letters."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    script: np.ndarray
    cells: np.ndarray
    first_cell: np.ndarray


def _lowered(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else text


def find_words(texts: list[str]) -> Words:
    """All runs of letters."""
    joined = "\n".join(map(_lowered, texts)) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[codes]
    kept = np.where(letter, codes, 0).astype(np.uint64)
    edge = np.diff(letter.astype(np.int8), prepend=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    at = np.flatnonzero(letter)
    before = np.where(at > 0, kept[at - 1], 0)
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (kept[at] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (
        kept[at + 1] * np.uint64(0x165667B19E3779F9)
    )
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    text = np.searchsorted(text_starts, start, side="right") - 1
    script = _SCRIPT[np.searchsorted(_STARTS, codes[start], side="right") - 1]
    lengths = end - start
    return Words(
        start - text_starts[text], end - text_starts[text], text, script,
        (mixed >> np.uint64(48)).astype(np.int64), np.cumsum(lengths) - lengths,
    )


def _lots(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of ``CHARACTERS`` together, or one longer text; with the first one's place."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHARACTERS:
            yield first, texts[first:k]
            first, size = k, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


@dataclass
class LanguageModel:
    """``weights``: for each cell and language the logarithm of its share; ``writes``: which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """For each word and language, the logarithm of how likely it is, to that of the likeliest language.

        Only languages written in the word's script come into question, if there are any.
        """
        scores = np.add.reduceat(self.weights[words.cells], words.first_cell, axis=0)
        possible = self.writes[words.script]
        scores[~possible & possible.any(axis=1, keepdims=True)] = -1e6
        scores -= scores.max(axis=1, keepdims=True)
        return np.maximum(scores, -1e3)


def fit_languages(docs: DataFrame, rows: int = 20_000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``rows`` documents (all, if there are fewer).

    Rows without text or language teach nothing; without any row left, the
    model knows no language.  What reaches the driver is a count for each cell
    and language.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(CELLS + len(_NAMES), dtype=np.int64)
                for _, lot in _lots(list(texts)):
                    words = find_words(lot)
                    counts[:CELLS] += np.bincount(words.cells, minlength=CELLS)
                    counts[CELLS:] += np.bincount(words.script, minlength=len(_NAMES))
                cell = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "cell": cell, "n": counts[cell]})

    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = (
        bounded_sample(labelled, "doc_id", rows)
        .select("text", "lang")
        .mapInPandas(counted, "lang string, cell int, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    found = np.zeros((CELLS + len(_NAMES), len(languages)))
    found[counts["cell"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    cells, scripts = found[:CELLS], found[CELLS:]
    shares = (cells + 0.1) / (cells.sum(axis=0) + 0.1 * CELLS)
    return LanguageModel(languages, np.log(shares).astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def best_paths(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of every word such that its text's scores, less ``switch`` for each change, are greatest.

    ``scores`` has the words of all texts one after another, ``sizes`` the words of each text.  Texts
    of similar size take the steps of the Viterbi algorithm side by side.
    """
    languages = scores.shape[1]
    ends = np.cumsum(sizes)
    path = np.zeros(len(scores), dtype=np.int64)
    order = [k for k in np.argsort(sizes, kind="stable") if sizes[k]]
    while order:
        longest = int(sizes[order[-1]])
        group = np.array(order[-max(1, min(256, 2_000_000 // (longest * languages))) :])
        del order[-len(group) :]
        size, first = sizes[group], ends[group] - sizes[group]
        # Shorter texts begin later, so that all end at the last step.
        lag = longest - size
        total = np.zeros((len(group), languages))
        best = np.zeros((longest, len(group)), dtype=np.int64)
        moved = np.zeros((longest, len(group), languages), dtype=bool)
        rows = np.arange(len(group))
        for step in range(longest):
            own = rows[len(group) - np.searchsorted(lag[::-1], step, side="right") :]
            best[step, own] = total[own].argmax(axis=1)
            change = total[own, best[step, own]][:, None] - switch
            moved[step, own] = change > total[own]
            total[own] = np.maximum(total[own], change) + scores[first[own] + step - lag[own]]
        at = total.argmax(axis=1)
        for step in range(longest - 1, -1, -1):
            own = rows[lag <= step]
            path[first[own] + step - lag[own]] = at[own]
            at[own] = np.where(moved[step, own, at[own]], best[step, own], at[own])
    return path


RESULT = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each whole text, its share of the letters, and the spans of all languages.

    A span runs from the start of its first word to the end of its last one.
    ``lang_pred`` is ``und``, with score 0 and no spans, if a text is missing,
    has no letter, or the model knows no language.  At equal shares the
    language first in the alphabet is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            out = []
            for first, lot in _lots([t or "" for t in batch["text"]]):
                out.append(_label(known, lot, batch["doc_id"].iloc[first : first + len(lot)]))
            if out:
                yield pd.concat(out)

    return docs.select("doc_id", "text").mapInPandas(labelled, RESULT)


def _label(model: LanguageModel, texts: list[str], doc_ids: pd.Series) -> pd.DataFrame:
    languages = np.array([*model.languages, "und"], dtype=object)
    main = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    spans: list[list[dict]] = [[] for _ in texts]
    words = find_words(texts)
    if model.languages and len(words.start):
        path = best_paths(model.word_scores(words), np.bincount(words.text, minlength=len(texts)))
        letters = np.zeros((len(texts), len(model.languages)))
        np.add.at(letters, (words.text, path), words.end - words.start)
        some = letters.sum(axis=1) > 0
        main[some] = letters[some].argmax(axis=1)
        score[some] = letters[some].max(axis=1) / letters[some].sum(axis=1)
        new = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
        last = np.append(new[1:], len(path)) - 1
        for text, start, end, lang in zip(words.text[new], words.start[new], words.end[last], languages[path[new]], strict=True):
            spans[text].append({"start": int(start), "end": int(end), "lang": lang})
    return pd.DataFrame({"doc_id": doc_ids.to_numpy(), "lang_pred": languages[main], "score": score, "spans": spans})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, learned from three of the four folds of its ids."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
