"""Personal data: numbers and dates replaced by pseudonyms of the same format.

Card numbers, phone numbers, network addresses, e-mail names and dates are found by shape
and validated. Each is then sent through a keyed permutation of all values of its format, a
Feistel network: a card number becomes another valid card number with its spaces in the
same places, a date another date written the same way. Equal values get equal pseudonyms
in every document, so records stay linked; without the key, nothing leads back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import IPv4Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import struct_array

ROUNDS = 10
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099

EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64})@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}")
ADDRESS = re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)")
DATE = re.compile(r"(?<![\d./-])(?:(\d{4})([-/.])(\d\d?)\2(\d\d?)|(\d\d?)([-/.])(\d\d?)\6(\d{4}))(?![\d]|[./-]\d)")
#: Groups of digits in a row: a card number, maybe with other numbers before and after it.
GROUPS = re.compile(r"(?<![\d])\d(?:[ -]?\d){12,}(?![\d])")
CARD = re.compile(r"\d(?:[ -]?\d){12,18}")
#: How a card number starts that has other numbers beside it, and how cards are mostly printed.
CARD_START = re.compile(r"(?:[3-6]\d|2[2-7])\d\d")
CARD_LAYOUTS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)}
PHONE = re.compile(r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}(?![\d])|(?<![\d+])\+\d{8,15}(?![\d])")


def permute(value: int, size: int, key: bytes, purpose: str, undo: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1, by a Feistel network that is walked until it lands inside."""
    a = isqrt(max(size - 1, 0)) + 1  # a * a >= size

    def mixed(half: int, turn: int) -> int:
        told = f"{purpose}:{size}:{turn}:{half}".encode()
        return int.from_bytes(blake2b(told, key=key, digest_size=32).digest(), "big") % a

    while True:
        left, right = divmod(value, a)
        if undo:
            for turn in reversed(range(ROUNDS)):
                left, right = (right - mixed(left, turn)) % a, left
        else:
            for turn in range(ROUNDS):
                left, right = right, (left + mixed(right, turn)) % a
        value = left * a + right
        if value < size:
            return value


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid (Luhn)."""
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def _fill(shape: str, digits: str) -> str:
    """Digits put in the places of a shape's digits."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _email(m: re.Match, key: bytes) -> str | None:
    """Letters and digits of the name change within their kinds; the domain stays."""
    kinds = [(c, "abcdefghijklmnopqrstuvwxyz" if c.isalpha() else "0123456789") for c in m[1].lower() if c.isalnum()]
    size = value = 0
    for c, alphabet in kinds:
        size, value = max(size, 1) * len(alphabet), value * len(alphabet) + alphabet.index(c)
    if not kinds:
        return None
    value, new = permute(value, size, key, "email"), []
    for _, alphabet in reversed(kinds):
        value, place = divmod(value, len(alphabet))
        new.append(alphabet[place])
    name = "".join(new.pop() if c.isalnum() else c for c in m[1])
    return name + m[0][len(m[1]):]


def _address(m: re.Match, key: bytes) -> str | None:
    parts = [int(p) for p in m[0].split(".")]
    if max(parts) > 255:
        return None
    value = int.from_bytes(bytes(parts), "big")
    return str(IPv4Address(permute(value, 1 << 32, key, "address")))


def _date(m: re.Match, key: bytes) -> str | None:
    """Years first, or days first, or months first where only that makes a date.

    Days and months get a leading zero unless the date has one of a single digit.
    """
    if m[1]:
        year, sign, orders = m[1], m[2], [(m[3], m[4], "{y}{s}{m}{s}{d}")]
    else:
        year, sign = m[8], m[6]
        orders = [(m[7], m[5], "{d}{s}{m}{s}{y}"), (m[5], m[7], "{m}{s}{d}{s}{y}")]
    for month, day, form in orders:
        try:
            days = (date(int(year), int(month), int(day)) - FIRST_DAY).days
        except ValueError:
            continue
        if 0 <= days < DAYS:
            new, width = FIRST_DAY + timedelta(permute(days, DAYS, key, "date")), min(len(month), len(day))
            return form.format(y=new.year, m=f"{new.month:0{width}}", d=f"{new.day:0{width}}", s=sign)
    return None


def _cards(text: str, start: int, end: int) -> list[re.Match]:
    """Valid card numbers within a stretch of text.

    Each is a run of whole groups of digits: all groups in a row, or fewer that start as
    cards do. Of runs that overlap, the usual layouts go first, then the longest.
    """
    found: list[re.Match] = []
    for row in GROUPS.finditer(text, start, end):
        groups, choices = [m.span() for m in re.finditer(r"\d+", row[0])], []
        for i, (first, _) in enumerate(groups):
            begins = CARD_START.match(row[0], *groups[i]) is not None
            for j in range(i, min(i + 19, len(groups))):
                last = groups[j][1]
                if not begins and (first, last) != (0, len(row[0])):
                    continue
                digits = _digits(row[0][first:last])
                if len(digits) > 19:
                    break
                if len(digits) >= 13 and check_digit(digits[:-1]) == int(digits[-1]):
                    usual = i == j or tuple(e - s for s, e in groups[i:j + 1]) in CARD_LAYOUTS
                    choices.append((not (begins and usual), -len(digits), row.start() + first, row.start() + last))
        taken: set[int] = set()
        for _, _, s, e in sorted(choices):
            if taken.isdisjoint(range(s, e)):
                taken.update(range(s, e))
                found.append(CARD.fullmatch(text, s, e))
    return found


def _card(m: re.Match, key: bytes) -> str | None:
    digits = _digits(m[0])
    size = len(digits) - 1
    new = f"{permute(int(digits[:-1]), 10 ** size, key, 'card'):0{size}d}"
    return _fill(m[0], f"{new}{check_digit(new)}")


def _phone(m: re.Match, key: bytes) -> str | None:
    """The country code stays, so numbers keep their format's meaning."""
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d\d|", m[0])[0]
    rest = m[0][len(country):]
    digits = _digits(rest)
    if not 7 <= len(digits) <= 13 or len(_digits(m[0])) < 9:
        return None
    return country + _fill(rest, f"{permute(int(digits), 10 ** len(digits), key, 'phone'):0{len(digits)}d}")


#: In this order; each kind is looked for between the places that those before it have claimed.
KINDS: dict[str, tuple[Callable[[str, int, int], Iterable[re.Match]], Callable[[re.Match, bytes], str | None]]] = {
    "email": (EMAIL.finditer, _email), "address": (ADDRESS.finditer, _address), "date": (DATE.finditer, _date),
    "card": (_cards, _card), "phone": (PHONE.finditer, _phone),
}
_ANY = re.compile(r"@|\d\D{0,3}\d\D{0,3}\d\D{0,3}\d")


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and (kind, start, end) of what they replaced in the original."""
    found: list[tuple[int, int, str, str]] = []
    if _ANY.search(text):
        for kind, (find, replace) in KINDS.items():
            if kind == "email" and "@" not in text:
                continue
            gaps = zip([0, *(f[1] for f in found)], [*(f[0] for f in found), len(text)])
            matches = [m for start, end in gaps for m in find(text, start, end)]
            found += [(m.start(), m.end(), kind, new) for m in matches if (new := replace(m, key)) is not None]
            found.sort()
    out, at = [], 0
    for start, end, _, new in found:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [(kind, start, end) for start, end, kind, _ in found]


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with pseudonyms in ``text``, and ``_replaced``: each place as kind:start:end.

    ``key`` takes 16 to 64 bytes; use one key for all data that must stay linked. Places are
    code points of the original text. A missing text stays missing with nothing replaced;
    other columns are kept, and one named ``_replaced`` is overwritten.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key takes 16 to 64 bytes")

    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, []) if t is None else pseudonymise(t, key) for t in texts.to_pylist()]
        return struct_array([("text", pa.string(), [t for t, _ in done]),
                             ("spans", pa.string(), [",".join(f"{k}:{s}:{e}" for k, s, e in f) for _, f in done])])

    kind = T.StructType([T.StructField("text", T.StringType()), T.StructField("spans", T.StringType())])
    told = docs.drop("_replaced").select(
        F.struct("*").alias("doc"), F.arrow_udf(replace, kind).asNondeterministic()(F.col("text")).alias("new"))
    return told.select(F.col("doc").withField("text", F.col("new.text")).alias("doc"), F.col("new.spans").alias("_replaced")).select(
        "doc.*", "_replaced")
