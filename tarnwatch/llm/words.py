"""Cutting texts into the words that a byte-level BPE vocabulary with word ends encodes one by one."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import Generic, TypeVar

import regex

T = TypeVar("T")

SPECIAL = ("<|startoftext|>", "<|endoftext|>")
_SPECIAL = regex.compile("(" + "|".join(regex.escape(s) for s in SPECIAL) + ")")

# The vocabulary's pattern for words: contractions, runs of letters, single digits, runs of anything else.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")

# str.split() also cuts at these, which are no white space in Unicode.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


_LETTERS = {chr(b): letter for b, letter in byte_letters().items()}
_TO_LETTERS = str.maketrans(_LETTERS)


def pieces(text: str) -> list[str]:
    """The stretches of ``text`` between white space; none of a text's words reaches over one."""
    return [p for p in _SPACE.split(text) if p] if _SEPARATORS.search(text) else text.split()


def words_of(piece: str) -> list[str]:
    """The words of a piece in byte letters, special tokens as they are.

    Words are composed (NFC) and lower-cased letter by letter; a capital sigma
    becomes the same small one everywhere.
    """
    if piece.isascii() and piece[:-1].isalpha():
        # By far the most pieces: letters alone, or letters and a mark.
        low = piece.lower()
        if low.isalpha():
            return [low]
        if low.isprintable():
            return [low[:-1], low[-1]]
    out: list[str] = []
    for k, part in enumerate(_SPECIAL.split(piece) if "<|" in piece else (piece,)):
        if k % 2:
            out.append(part)
        elif part.isascii():
            found = _WORD.findall(part.lower())
            out += found if part.isprintable() else [w.translate(_TO_LETTERS) for w in found]
        else:
            low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found = [low] if low.isalpha() else _WORD.findall(low)
            out += [w.encode().decode("latin-1").translate(_TO_LETTERS) for w in found]
    return out


class Remembered(dict, Generic[T]):
    """What ``make`` returns for each piece, kept for the next time it occurs.

    At ``limit`` entries everything is forgotten, so memory stays bounded
    whatever the texts hold.
    """

    def __init__(self, make: Callable[[str], T], limit: int = 800_000) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, piece: str) -> T:
        value = self.make(piece)
        if len(self) >= self.limit:
            self.clear()
        if len(piece) <= 64:
            self[piece] = value
        return value
