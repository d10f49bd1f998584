"""Made-up personal data between made-up neighbours: every valid value goes, and its format stays."""

import random
import re
from datetime import date, timedelta

from tarnwatch.llm import pseudonyms
from tarnwatch.llm.pseudonyms import Permutation, _replaced, luhn_digit

NEIGHBOURS = ["", "12/27", "123", "no. 5,", "(", "word", "at 10:30", "99", "x-1", "page 7"]


def digits(n):
    return "".join(random.choices("0123456789", k=n))


def card():
    body = random.choice("3456") + digits(14)
    number = body + str(luhn_digit(body))
    return random.choice([number, " ".join(number[k : k + 4] for k in range(0, 16, 4))])


def day():
    d = date(1950, 1, 1) + timedelta(random.randrange(30_000))
    return random.choice([f"{d:%Y-%m-%d}", f"{d:%m/%d/%Y}", f"{d.month}/{d.day}/{d.year}", f"{max(d.day, 13)}/{d.month if d.month != 2 else 3}/{d.year}", f"{d:%d.%m.%Y}"])


def phone():
    a, b, c = str(random.randint(200, 999)), str(random.randint(200, 999)), digits(4)
    return random.choice([f"{a}-{b}-{c}", f"({a}) {b}-{c}", f"{a}{b}{c}", f"+1 {a} {b} {c}", f"+44 20 {digits(4)} {digits(4)}", f"+49{random.randint(30, 99)}{digits(8)}"])


def social():
    return f"{random.randint(100, 665)}-{random.randint(10, 99)}-{random.randint(1000, 9999)}"


def address():
    return ".".join(str(random.randint(0, 255)) for _ in range(4))


def test_every_valid_value_gets_another_one_of_its_format():
    random.seed(8)
    permute = Permutation(b"key")
    for make in (card, day, phone, social, address):
        for _ in range(600):
            value, before, after = make(), random.choice(NEIGHBOURS), random.choice(NEIGHBOURS)
            new, count = _replaced(f"{before} {value} {after}", permute)
            assert count == 1, (before, value, after, new)
            other = new[len(before) + 1 : len(new) - len(after) - 1]
            assert new == f"{before} {other} {after}" and other != value
            shape = r"\d+" if make is address else r"\d"
            assert re.sub(shape, "0", other) == re.sub(shape, "0", value)
            assert _replaced(value, permute) == (other, 1)
            assert _replaced(other, permute)[1] == 1, "a pseudonym is a valid value itself"


def test_different_days_stay_different():
    permute = Permutation(b"key")
    for form in ("{0.month}/{0.day}/{0.year}", "{0:%d.%m.%Y}"):
        days = [form.format(date(1999, 1, 1) + timedelta(k)) for k in range(2_000)]
        assert len({pseudonyms.pseudonym("day", d, permute) for d in days}) == len(days)


def test_what_is_no_personal_value_stays():
    for text in ("000-00-0000", "666-12-3456", "13/13/2001", "4207051279108085", "300.1.1.1", "1700000000", "+1 2", "order 12345678901234"):
        assert _replaced(text, Permutation(b"key")) == (text, 0)
