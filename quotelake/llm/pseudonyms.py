"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that validate as personal data, and the changeable part of
mail addresses and quoted credentials, are replaced by a keyed permutation of
the values of the same format. The permutation is a Feistel network over the
value's index among all values of its format, so a card number becomes
another valid card number, a date another date, and equal values get equal
pseudonyms in every document without any table of them. Numbers that fail
their check (a wrong check digit, an octet above 255) are left alone.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

KINDS = ("email", "secret", "iban", "ip", "date", "ssn", "card", "phone")
RESULT = (
    T.StructType()
    .add("text", "string")
    .add("n_replaced", "long")
    .add("kinds", T.MapType(T.StringType(), T.LongType()))
)
ROUNDS = 8
# Dates are permuted within these years.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

# Characters that are exchanged for one another.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
HEX_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF")

EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]++)(@[\w-]+(?:\.[\w-]+)+)")
SECRET = re.compile(
    r"""(?i)(?<![a-z])((?:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{0,3}[:=]\s{0,3}["']?)([\w+/-]{16,})"""
)
SECRET_WORDS = ("token", "secret", "passw", "key")
IBAN = re.compile(r"([A-Z]{2})(?<!\w[A-Z]{2})(\d{2})((?: ?[A-Z0-9]){11,30})(?!\w)")
IBAN_LEAST = 11
# Where numbers may be: cheap to find, then searched for the formats below.
DIGITS = re.compile(r"[+(0-9][0-9 ()./+-]{6,}")
NUMBER = re.compile(
    r"""
    (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
    |(?P<date>(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?=T\d\d|(?![\w/-])))
    |(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)
        |(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){2,5}(?!\w))
    |(?P<card>(?<!\w)(?:\d{13,19}|\d{4}(?P<a>[ -])\d{4}(?P=a)\d{4}(?P=a)\d{1,7}|\d{4}(?P<b>[ -])\d{6}(?P=b)\d{5})(?!\w))
    """,
    re.VERBOSE,
)


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``range(size)``; each tweak has its own.

    A balanced Feistel network over the next even number of bits, applied
    again while it leads outside the range.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    person = blake2b(tweak.encode(), digest_size=16).digest()
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = blake2b(right.to_bytes(width, "big") + bytes([i]), key=key, person=person).digest()
            while len(digest) < width:
                digest += blake2b(digest, key=key, person=person).digest()
            left, right = right, left ^ (int.from_bytes(digest[:width], "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_until(value: int, size: int, key: bytes, tweak: str, valid: Callable[[int], bool]) -> int:
    """The same permutation restricted to valid values."""
    value = permute(value, size, key, tweak)
    while not valid(value):
        value = permute(value, size, key, tweak)
    return value


def permute_characters(text: str, key: bytes, tweak: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Permute the letters and digits of ``text``; case, accents and other
    characters stay where they are."""
    found = [next(((a, a.index(c)) for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for x in found:
        if x:
            value, size = value * len(x[0]) + x[1], size * len(x[0])
    if size == 1:
        return text
    value = permute(value, size, key, f"{tweak}/{len(text)}")
    out = []
    for c, x in zip(reversed(text), reversed(found), strict=True):
        if x:
            value, c = divmod(value, len(x[0]))
            c = x[0][c]
        out.append(c)
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def luhn_digit(digits: str) -> str:
    """Check digit to append to ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    body = digits[:-1]
    if luhn_digit(body) != digits[-1] or not int(digits):
        return None
    body = str(permute(int(body), 10 ** len(body), key, f"card/{len(body)}")).zfill(len(body))
    return _refill(text, body + luhn_digit(body))


def _ip(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    value = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _day_after_12(index: int) -> bool:
    return (FIRST_DAY + dt.timedelta(index)).day > 12


def _date(text: str, key: bytes) -> str | None:
    """Another date in the same format.

    With slashes the day comes first, and the month only where no such date exists.
    Those dates are permuted among themselves, so no two texts get one pseudonym.
    """
    formats = ("%Y-%m-%d",) if text[4] == "-" else ("%d/%m/%Y", "%m/%d/%Y") if text[2] == "/" else ("%d.%m.%Y",)
    for form in formats:
        try:
            day = dt.datetime.strptime(text, form).date()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            index, size = (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
            if form == "%m/%d/%Y":
                index = permute_until(index, size, key, "date/month first", _day_after_12)
            else:
                index = permute(index, size, key, "date")
            return (FIRST_DAY + dt.timedelta(index)).strftime(form)
    return None


def _valid_ssn(value: int) -> bool:
    area, group, serial = value // 10**6, value // 10**4 % 100, value % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _ssn(text: str, key: bytes) -> str | None:
    value = int(_digits(text))
    if not _valid_ssn(value):
        return None
    return _refill(text, str(permute_until(value, 10**9, key, "ssn", _valid_ssn)).zfill(9))


def _phone(text: str, key: bytes) -> str | None:
    country = re.match(r"\+\d{1,3}(?=\D)", text)
    start = country.end() if country else 0
    digits = _digits(text[start:])
    if not 7 <= len(digits) <= 15:
        return None
    value = permute(int(digits), 10 ** len(digits), key, f"phone/{len(digits)}")
    return text[:start] + _refill(text[start:], str(value).zfill(len(digits)))


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(number) % 97:02d}"


def _iban(match: re.Match, key: bytes) -> tuple[str | None, int]:
    """The pseudonym and where the number ends.

    Words in capitals and other numbers may follow it, so the longest run of
    whole words that fits the check digits counts.
    """
    country, check, shape = match.groups()
    while len(account := shape.replace(" ", "")) >= IBAN_LEAST:
        if _iban_check(country, account) == check:
            rest = iter(permute_characters(account, key, f"iban/{country}"))
            new = "".join(c if c == " " else next(rest) for c in shape)
            return country + _iban_check(country, new.replace(" ", "")) + new, match.start(3) + len(shape)
        shape = shape.rpartition(" ")[0]
    return None, match.end(2)


def _email(match: re.Match, key: bytes) -> str:
    return permute_characters(match[1], key, f"email/{match[2].lower()}") + match[2]


def _secret(match: re.Match, key: bytes) -> str:
    value = match[2]
    alphabets = next(((a,) for a in HEX_ALPHABETS if set(value) <= set(a)), ALPHABETS)
    return match[1] + permute_characters(value, key, "secret", alphabets)


_NUMBERS = {"ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}


def pseudonymize(text: str, key: bytes) -> tuple[str, Counter]:
    """The text with its personal data replaced, and how many of each kind."""
    counts: Counter = Counter()

    def replaced(kind: str, old: str, new: str | None) -> str:
        if new is None:
            return old
        counts[kind] += 1
        return new

    if "@" in text:
        text = EMAIL.sub(lambda m: replaced("email", m[0], _email(m, key)), text)
    lower = text.lower()
    if any(word in lower for word in SECRET_WORDS):
        text = SECRET.sub(lambda m: replaced("secret", m[0], _secret(m, key)), text)
    ibans, end = [], 0
    while m := IBAN.search(text, end):
        new, end = _iban(m, key)
        if new:
            ibans.append((m.start(), end, replaced("iban", m[0], new)))
    out, done = [], 0
    # Other numbers are searched for between these, not in their pseudonyms.
    for start, end, iban in [*ibans, (len(text), len(text), "")]:
        for span in DIGITS.finditer(text, done, start):
            # Three characters more, so that a format's end is judged by what follows.
            for m in NUMBER.finditer(text, span.start(), min(span.end() + 3, start)):
                out += text[done : m.start()], replaced(m.lastgroup, m[0], _NUMBERS[m.lastgroup](m[0], key))
                done = m.end()
        out += text[done:start], iban
        done = end
    return "".join(out), counts


def pseudonymized(text: str | Column, key: bytes) -> Column:
    """Struct of the text with pseudonyms, ``n_replaced`` and counts by kind.

    ``key`` (1 to 64 bytes) selects the permutation and should be kept secret:
    with it the values can be recovered, without it they can only be linked.
    A null text stays null, with nothing replaced.
    """

    @arrow_udf(RESULT)
    def replace(texts: pa.Array) -> pa.Array:
        out = []
        for x in texts:
            new, counts = (None, {}) if x.as_py() is None else pseudonymize(x.as_py(), key)
            out.append({"text": new, "n_replaced": sum(counts.values()), "kinds": list(counts.items())})
        return pa.array(out, to_arrow_type(RESULT))

    return replace(F.col(text) if isinstance(text, str) else text)
