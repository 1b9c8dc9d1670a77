"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is checked to be what it looks like, then permuted among all values of
its format by a keyed Feistel network.  The same value gets the same pseudonym
in every document, different values stay different, and a valid card number or
date stays valid.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coinlens.llm.store import corpus_table
from coinlens.llm.words import text_slices

ROUNDS = 8
#: Formats with 2 ** MAX_BITS values or more are permuted character by character.
MAX_BITS = 391
KEY_SETTING = "spark.coinlens.pseudonymKey"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

#: Characters of an account number (IBAN) by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

PATTERN = re.compile(
    r"""
    (?<![0-9A-Za-z])(?P<secret>[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])
    |(?<![\w.+-])(?P<email>[\w.+-]+)@(?=[\w-]+(?:\.[\w-]+)+)
    |(?<![0-9A-Za-z])(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?)(?![0-9A-Za-z])
    |(?<![\d.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
    |(?<!\d)(?P<day>\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?([./])\d\d?\6\d{4})(?!\d)
    |(?P<phone>\+\d{1,3}[ ]?\(\d{1,4}\)[ ]?\d{3}[ -]?\d{4}|\(\d{3}\)[ ]?\d{3}-\d{4}
        |\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|(?<!\d)\d{3}[-.]\d{2,3}[-.]\d{4})(?!\d)
    |(?<!\d)(?P<number>\d{4}([ -])\d{4}\9\d{4}\9\d{1,7}|\d{4}([ -])\d{6}\10\d{5}|\d{8,19})(?!\d)
    """,
    re.VERBOSE,
)


@lru_cache(maxsize=100_000)
def permuted(value: int, size: int, kind: str, key: bytes) -> int:
    """A keyed permutation of 0..size-1, another one for each ``kind`` and size.

    The network permutes a square of at least ``size`` values; results beyond
    ``size`` are permuted again, which keeps the mapping one to one.  ``size`` is
    below 2 ** MAX_BITS.
    """
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            data = f"{kind}|{size}|{turn}|{right}".encode()
            mark = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=16 + size.bit_length() // 8).digest())
            left, right = right, (left + mark) % side
        value = left * side + right
        if value < size:
            return value


def _with_many_symbols(shape: str, kind: str, key: bytes, of: list[str]) -> str:
    """As _with_symbols, for text of any length: the network adds to the characters
    of one half a keyed stream made from the other half, in linear time."""
    places = [i for i, alphabet in enumerate(of) if alphabet]
    sizes = np.array([len(of[i]) for i in places], np.uint64)
    values = np.array([of[i].index(shape[i]) for i in places], np.uint64)
    middle = len(places) // 2
    halves = slice(None, middle), slice(middle, None)
    start = hashlib.blake2b(f"{kind}|{len(places)}".encode(), key=key).digest()
    for turn in range(ROUNDS):
        own, other = halves[turn % 2], halves[1 - turn % 2]
        stream = hashlib.shake_256(start + bytes([turn]) + values[other].astype(np.uint8).tobytes())
        marks = np.frombuffer(stream.digest(8 * len(values[own])), "<u8")
        values[own] = (values[own] + marks % sizes[own]) % sizes[own]
    out = list(shape)
    for i, value in zip(places, values.tolist()):
        out[i] = of[i][value]
    return "".join(out)


def _with_symbols(shape: str, kind: str, key: bytes, alphabets: tuple[str, ...]) -> str:
    """Permutes the characters of ``shape`` that an alphabet has, all at once,
    each within its alphabet; the others stay."""
    of = [next((a for a in alphabets if c in a), "") for c in shape]
    kind = f"{kind}|{''.join(a[:1] or c for a, c in zip(of, shape))}"
    value, size = 0, 1
    for c, alphabet in zip(shape, of):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
            if size >> MAX_BITS:
                return _with_many_symbols(shape, kind, key, of)
    if size == 1:
        return shape
    value, out = permuted(value, size, kind, key), []
    for c, alphabet in zip(reversed(shape), reversed(of)):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def _placed(digits: str, text: str) -> str:
    """``digits`` in the places that letters and digits have in ``text``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in text)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return _iban_check(plain[:2], plain[4:]) == plain[2:4]


def _iban_end(text: str) -> int:
    """Where the account number that ``text`` begins with ends.

    Short words in capitals after a number look like more groups of it.  So it may
    end at any space: where its country's numbers do, or else at the last place
    where the check digits are right.  If they are right nowhere, it ends where its
    country's numbers do, or before what looks like the start of another one.
    """
    length = IBAN_LENGTHS.get(text[:2])
    ends = {len(text[:end].replace(" ", "")): end for end in (*(m.start() for m in re.finditer(" ", text)), len(text))}
    own = ends.get(length)
    tried = [own] if own else []
    tried += [end for n, end in reversed(ends.items()) if end == len(text) or not length and n >= min(IBAN_LENGTHS.values())]
    for end in tried:
        if _is_iban(text[:end]):
            return end
    another = re.search(r" [A-Z]{2}\d\d", text)
    return own or (another.start() if another else len(text))


def _number(text: str, key: bytes) -> str:
    digits = "".join(filter(str.isdigit, text))
    if len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1]:
        body = _with_symbols(digits[:-1], "card", key, (string.digits,))
        return _placed(body + luhn_digit(body), text)
    while True:  # other numbers never become valid card numbers
        digits = _with_symbols(digits, "number", key, (string.digits,))
        if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1]:
            return _placed(digits, text)


@lru_cache(maxsize=1)
def _late_days() -> list[dt.date]:
    """All dates after the 12th of their month."""
    days = (FIRST_DAY + dt.timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1))
    return [day for day in days if day.day > 12]


def _day(text: str, key: bytes) -> str:
    parts = [int(x) for x in re.split(r"[-./]", text)]
    mark = "-" if "-" in text else "/" if "/" in text else "."
    year_first = text[:4].isdigit()
    month_first = not year_first and mark == "/" and parts[0] <= 12 < parts[1]
    try:
        day = dt.date(*parts) if year_first else dt.date(parts[2], *(parts[:2] if month_first else parts[1::-1]))
    except ValueError:
        return text
    if not FIRST_DAY <= day <= LAST_DAY:
        return text
    if month_first:  # stays a date that can't be read day first, so it equals no other one's pseudonym
        late = _late_days()
        return f"{late[permuted(bisect_left(late, day), len(late), 'month first', key)]:%m/%d/%Y}"
    days = permuted((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "day", key)
    day = FIRST_DAY + dt.timedelta(days)
    return f"{day:%Y{mark}%m{mark}%d}" if year_first else f"{day:%d{mark}%m{mark}%Y}"


def pseudonym(kind: str, text: str, key: bytes) -> str:
    """The pseudonym of a value; the value itself if it isn't valid."""
    if kind == "email":
        return _with_symbols(text.lower(), kind, key, (string.ascii_lowercase, string.digits)) + "@"
    if kind == "secret":
        digits = _with_symbols(text.lower(), kind, key, ("0123456789abcdef",))
        return digits.upper() if text.isupper() else digits
    if kind == "address":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 1 << 32, kind, key).to_bytes(4)))
    if kind == "iban":
        if not _is_iban(text):
            return text
        plain = text.replace(" ", "")
        account = _with_symbols(plain[4:], kind, key, (string.digits, string.ascii_uppercase))
        return _placed(plain[:2] + _iban_check(plain[:2], account) + account, text)
    if kind == "phone":
        digits = "".join(filter(str.isdigit, text))
        return _placed(_with_symbols(digits, kind, key, (string.digits,)), text)
    return _day(text, key) if kind == "day" else _number(text, key)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    replaced, done, parts = 0, 0, []
    while match := PATTERN.search(text, done):
        kind = match.lastgroup
        start, end = match.span()
        value = match[kind]
        if kind == "iban":
            value = value[: _iban_end(value)]
            end = start + len(value)
        new = pseudonym(kind, value, key)
        replaced += new.rstrip("@") != value
        parts += text[done:start], new
        done = end
    return "".join(parts) + text[done:], replaced


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``n_replaced``.

    Replaced are e-mail names, IP addresses, phone, card, bank account and other
    numbers of 8 to 19 digits, dates of the years 1900 to 2099, and hexadecimal
    secrets.  Dates are 2024-12-31, 2024/12/31, 31.12.2024 or 31/12/2024, and
    12/31/2024 where only the month can come first; these have pseudonyms of
    their own, the others share one per date.  Impossible values, such as
    31 February, stay, as does all other text.  A null text stays null.  A column named ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            done = [(None, 0) if t is None else pseudonymise_text(t, key) for t in batch["text"].to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array([t for t, _ in done], batch["text"].type)
            columns["n_replaced"] = pa.array([n for _, n in done], pa.int64())
            yield pa.record_batch(list(columns.values()), list(columns))

    return docs.mapInArrow(replace, f"{docs.schema.simpleString()[7:-1]},n_replaced:bigint")


def run_pseudonymise(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with pseudonyms.  The key is the session setting KEY_SETTING;
    without one, a new key links values within this run only."""
    setting = spark.conf.get(KEY_SETTING, None)
    key = hashlib.blake2b(setting.encode()).digest() if setting else secrets.token_bytes(64)
    return pseudonymise(corpus_table(spark, base_dir, "documents").select("doc_id", "text"), key)
