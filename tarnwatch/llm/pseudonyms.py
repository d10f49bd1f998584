"""Personal data in texts replaced by pseudonyms of the same format, by a keyed permutation."""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Sequence
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.tables import packed, table, unpacked

KEY_SETTING = "spark.tarnwatch.pseudonymKey"
ROUNDS = 8

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX = "0123456789abcdef"

PERSONAL = re.compile(
    r"""
    (?<![\w.+%-])(?P<mailbox>[\w.+%-]+)(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?<=\bAKIA)(?P<access_key>[0-9A-Z]{16})(?![0-9A-Z])
  | (?i:\b(?:password|passwd|secret|token|api[_-]?key)\b["']?\s*[:=]\s*["']?)(?P<secret>[A-Za-z0-9]{8,})
  | (?=[0-9+(])(?:
        (?<![\d.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
      | (?<!\d)(?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)
      | (?<![\w+])(?P<abroad>\+[1-9]\d{0,2}(?:[ .-]?(?:\(\d{1,4}\)|\d{2,})){1,6})(?![\d/:])
      | (?<![\w.-])(?P<plain_phone>[2-9]\d{2}[2-9]\d{6})(?![\w-]|\.\d)
      | (?<![\w-])(?P<social>\d{3}-\d{2}-\d{4})(?![\w-])
      | (?<![\w./-])(?P<day>\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w/-])
      | (?<!\d)(?P<card>\d{4}(?:[ -]?\d){9,15})(?!\d)
    )
    """,
    re.VERBOSE,
)

# How many digits a card number has by its first one, the usual length first.
CARD_DIGITS = {"2": (16,), "3": (15, 16, 14), "4": (16, 13, 19), "5": (16,), "6": (16, 19, 18, 17)}

# How many digits a phone number has with its country's code, the usual lengths first.
PHONE_DIGITS = (12, 11, 10, 9, 8, 13, 14, 15)

FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73_049  # up to the end of 2099


class Permutation:
    """Keyed permutations of the numbers below any size.

    A Feistel network permutes the numbers of the next larger even count of
    bits.  A result outside the wanted set goes through it again until one is
    inside, which makes a permutation of that set, whatever the set is.
    """

    def __init__(self, key: bytes) -> None:
        self.key = key

    def __call__(self, value: int, size: int, kind: str, belongs: Callable[[int], bool] = lambda _: True) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = divmod(value, 1 << half)
            for turn in range(ROUNDS):
                text = f"{kind}:{size}:{turn}:{right}".encode()
                mask = int.from_bytes(blake2b(text, key=self.key, digest_size=half // 8 + 1).digest(), "big")
                left, right = right, left ^ (mask & ((1 << half) - 1))
            value = (left << half) | right
            if value < size and belongs(value):
                return value

    def letters(self, text: str, alphabets: Sequence[str], kind: str) -> str:
        """``text``, whose letters are each from the alphabet at the same place, as another such text."""
        value, size = 0, 1
        for letter, alphabet in zip(text, alphabets, strict=True):
            value, size = value * len(alphabet) + alphabet.index(letter), size * len(alphabet)
        value = self(value, size, kind) if size > 1 else 0
        out = []
        for alphabet in reversed(alphabets):
            value, k = divmod(value, len(alphabet))
            out.append(alphabet[k])
        return "".join(reversed(out))


def luhn_digit(digits: str) -> int:
    """The check digit to follow ``digits``."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _refill(text: str, digits: str) -> str:
    """``text`` with ``digits`` in place of its own."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in text)


def _alphabets(text: str) -> list[str]:
    if all(c in HEX for c in text):
        return [HEX] * len(text)
    return [next((a for a in (DIGITS, LOWER, UPPER) if c in a), c) for c in text]


def pseudonym(kind: str, found: str, permute: Permutation) -> str | None:
    """What stands for ``found``, or None if it is no valid value of its kind."""
    digits = "".join(c for c in found if c in DIGITS)
    if kind == "mailbox":
        return permute.letters(found, [next((a for a in (DIGITS, LOWER, UPPER) if c in a), c) for c in found], kind)
    if kind == "secret":
        return permute.letters(found, _alphabets(found), kind) if any(c in DIGITS for c in found) else None
    if kind == "access_key":
        return permute.letters(found, [DIGITS + UPPER] * len(found), kind)
    if kind == "card":
        if luhn_digit(digits[:-1]) != int(digits[-1]) or len(digits) not in CARD_DIGITS.get(digits[0], ()):
            return None
        body = len(digits) - 2
        new = digits[0] + str(permute(int(digits[1:-1]), 10**body, kind)).zfill(body)
        return _refill(found, new + str(luhn_digit(new)))
    if kind == "address":
        parts = [int(p) for p in found.split(".")]
        if max(parts) > 255:
            return None
        new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "abroad" and not (digits[0] == "1" and len(digits) == 11):
        # The country's code stays: what stands before the first separator, or else two digits.
        lead = re.match(r"\+(\d{1,3}(?!\d)|\d\d)", found)
        code = lead[1] if lead else ""
        size = len(digits) - len(code)
        return _refill(found, code + str(permute(int(digits[len(code) :]), 10**size, kind)).zfill(size))
    if kind in ("phone", "abroad", "plain_phone"):
        own = digits[-10:]
        usual = _usual_phone(int(own))
        new = permute(int(own), 10**10, "phone", lambda v: _usual_phone(v) == usual)
        return _refill(found, digits[:-10] + str(new).zfill(10))
    if kind == "social":
        if not _is_social(int(digits)):
            return None
        return _refill(found, str(permute(int(digits), 10**9, kind, _is_social)).zfill(9))
    return _other_day(found, permute)


def _usual_phone(number: int) -> bool:
    """Whether neither the area nor the exchange of a ten-digit number begins with 0 or 1."""
    return number // 10**9 > 1 and number // 10**6 % 10 > 1


def _is_social(number: int) -> bool:
    """Areas 000, 666 and from 900 on, group 00 and serial number 0000 are never given out."""
    area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _other_day(found: str, permute: Permutation) -> str | None:
    """A date, read as year-month-day, month/day/year or day.month.year; with slashes, a first number above 12 is the day.

    The new one has as many digits in each place, and can be read in the same way only.
    """
    mark = next(c for c in found if c not in DIGITS)
    parts = found.split(mark)
    day_first = mark == "/" and int(parts[0]) > 12
    order = (2, 1, 0) if day_first else {"-": (0, 1, 2), "/": (2, 0, 1), ".": (2, 1, 0)}[mark]
    short = [k > 0 and len(parts[place]) == 1 for k, place in enumerate(order)]

    def alike(number: int) -> bool:
        day = date.fromordinal(FIRST_DAY + number)
        return not (short[1] and day.month > 9) and not (short[2] and day.day > 9) and not (day_first and day.day < 13)

    try:
        own = date(*(int(parts[place]) for place in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= own < DAYS:
        return None
    new = date.fromordinal(FIRST_DAY + permute(own, DAYS, "day", alike))
    for place, value in zip(order, (new.year, new.month, new.day), strict=True):
        parts[place] = str(value).zfill(len(parts[place]))
    return mark.join(parts)


def _candidates(kind: str, found: str) -> list[str]:
    """``found``, or what a card or foreign phone number may be of it, the likeliest first, since other digits can follow.

    Such a number ends where a group of digits does, and has a usual length.
    """
    if kind not in ("card", "abroad"):
        return [found]
    ends = [k for k in range(1, len(found) + 1) if found[k - 1] in DIGITS and found[k : k + 1] not in tuple(DIGITS)]
    by_size = {sum(c in DIGITS for c in found[:k]): found[:k] for k in ends}
    sizes = CARD_DIGITS.get(found[0], ()) if kind == "card" else (11, *PHONE_DIGITS) if found[1] == "1" else PHONE_DIGITS
    return [by_size[n] for n in sizes if n in by_size]


def _replaced(text: str, permute: Permutation) -> tuple[str, int]:
    out: list[str] = []
    count = done = at = 0
    while match := PERSONAL.search(text, at):
        kind = match.lastgroup or ""
        start = match.start(kind)
        for found in _candidates(kind, match[kind]):
            new = pseudonym(kind, found, permute)
            if new is not None:
                out += (text[done:start], new)
                done = at = start + len(found)
                count += 1
                break
        else:
            # What is no valid value as a whole may hold one, from its next group of digits on.
            at = start + 1
            while at < match.end() and text[at].isalnum():
                at += 1
    return "".join([*out, text[done:]]), count


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Texts in which personal numbers, dates, mailboxes and credentials are pseudonyms of the same format.

    Card numbers count if their check digit is right, whatever digits follow,
    addresses if none of their four numbers is above 255, dates and social
    security numbers if such exist.  Phone numbers are North American ones, with
    or without separators, and those of other countries with a plus sign.
    Anything else stays.  A value has the same pseudonym wherever it occurs, so documents stay linked, and the ``key``
    (up to 64 bytes) is needed to find it.  Without one, a new key is drawn for this
    DataFrame: links then hold within it alone.

    Returns the input's columns with the new ``text``, and ``replaced``, the
    number of values.  Missing and empty texts stay as they are.
    """
    permute = Permutation(key or secrets.token_bytes(32))

    def replaced(texts: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if t is None else _replaced(t, permute) for t in texts]
        return pd.DataFrame(found, columns=["text", "replaced"])

    # Only texts with a digit or an at sign go to Python.
    rows = packed(docs, ["text"])
    suspect = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    done = rows.withColumn("new", F.pandas_udf(replaced, "text string, replaced int")(suspect))
    return unpacked(
        done.select(F.coalesce("new.text", "text").alias("text"), "rest", "new.replaced"),
        [c for c in docs.columns if c != "replaced"],
        {"replaced": F.col("replaced")},
    )


def key_of(spark: SparkSession) -> bytes | None:
    """The key in the session's setting ``KEY_SETTING``, if there is one."""
    key = spark.conf.get(KEY_SETTING, None)
    return key.encode() if key else None


def documents_with_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder with pseudonyms for personal data."""
    return replace_personal_data(table(spark, folder, "documents"), key_of(spark))
