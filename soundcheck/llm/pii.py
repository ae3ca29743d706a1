"""Replacing personal data by pseudonyms of the same format.

Numbers and dates that pass their own rules (check digits, calendar, numbering plan) are
numbered within all valid values of their format, and a keyed Feistel cipher permutes those
numbers.  Equal values therefore get equal pseudonyms in every document, different values
different ones, pseudonyms are valid too, and whoever holds the key can turn them back.
Phone numbers outside the numbering plan are replaced by others outside it.

Recognised: payment cards, phone numbers of the North American plan and those with a + and
country code (which stays), IBANs (the country stays), social security numbers, IPv4 addresses, dates, the part of e-mail addresses before the @, and access-key ids.
Everything else stays as it is, to the character.  Null texts stay null.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The key of the sample query; pass a secret one for real data.
SAMPLE_KEY = b"replace me"
ROUNDS = 8

_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """``value`` under a keyed permutation of 0 to ``size`` - 1; ``back`` undoes it."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:  # numbers past the size take another turn
        left, right = value >> half, value & mask
        for turn in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
            data = f"{kind}:{size}:{turn}:{left if back else right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=32).digest(), "big") & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _classes(text: str) -> list[str]:
    sets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return [next((s for s in sets if c in s), c) for c in text]


def _permute_text(text: str, key: bytes, kind: str, back: bool) -> str:
    """Letters become letters of the same case and digits digits; all else stays."""
    sets, value, size = _classes(text), 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permuted(value, size, key, f"{kind}:{''.join(s[0] for s in sets)}", back)
    out = []
    for s in reversed(sets):
        value, place = divmod(value, len(s))
        out.append(s[place])
    return "".join(reversed(out))


def _fill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in string.digits else c for c in pattern)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(found: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    head, rest = digits[:1], digits[1:-1]
    if head != "4":  # the issuer's range takes two digits or more
        head, rest = digits[:4], digits[4:-1]
    new = head + str(permuted(int(rest), 10 ** len(rest), key, f"card{head}", back)).zfill(len(rest))
    return _fill(found, new + luhn_digit(new))


def _international(found: str, key: bytes, back: bool) -> str | None:
    plain = found.replace("(0)", "(o)", 1)  # dialled only within the country, so no part of the number
    digits = re.sub(r"\D", "", plain)
    code = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3
    number = digits[code:]
    if digits[0] == "1":
        return _phone(found, key, back) if len(number) == 10 else None
    if not 8 <= len(digits) <= 15:
        return None
    least = 0 if number[0] == "0" else 10 ** (len(number) - 1)  # a first digit of 0 stays, others never become 0
    size = 9 * least or 10 ** (len(number) - 1)
    new = least + permuted(int(number) - least, size, key, f"phone+{digits[:code]}{'' if least else '-0'}", back)
    return _fill(plain, digits[:code] + str(new).zfill(len(number))).replace("(o)", "(0)")


def iban_digits(country: str, account: str) -> str:
    """The two check digits between ``country`` and ``account``."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


def _iban(found: str, key: bytes, back: bool) -> str | None:
    plain = found.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if iban_digits(country, account) != plain[2:4]:
        return None
    account = _permute_text(account, key, f"iban{country}", back)
    new = iter(country + iban_digits(country, account) + account)
    return "".join(c if c == " " else next(new) for c in found)


def _phone(found: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    area, exchange, line = int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    if area >= 200 and exchange >= 200:
        value = permuted(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000, key, "phone", back)
        rest, line = divmod(value, 10_000)
        area, exchange = (x + 200 for x in divmod(rest, 800))
    else:  # first the areas below 200 with any exchange, then the others with exchanges below 200
        place = area * 1_000 + exchange if area < 200 else 200_000 + (area - 200) * 200 + exchange
        place, line = divmod(permuted(place * 10_000 + line, 360_000 * 10_000, key, "phone-unplanned", back), 10_000)
        area, exchange = divmod(place, 1_000) if place < 200_000 else divmod(place - 200_000 + 200 * 200, 200)
    return _fill(found, f"{digits[:-10]}{area:03}{exchange:03}{line:04}")


def _social(found: str, key: bytes, back: bool) -> str | None:
    area, group, serial = (int(x) for x in found.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9_999 + serial - 1
    rest, serial = divmod(permuted(value, 898 * 99 * 9_999, key, "social", back), 9_999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(found: str, key: bytes, back: bool) -> str | None:
    parts = found.split(".")
    if any(int(x) > 255 or str(int(x)) != x for x in parts):
        return None
    value = permuted(int.from_bytes(bytes(map(int, parts)), "big"), 2**32, key, "ipv4", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: str, key: bytes, back: bool) -> str | None:
    parts = re.split(r"\D", found)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
    try:
        day = datetime.date(*(int(parts[i]) for i in order)).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    kind = "date" if order != (2, 0, 1) else "date-month-first"
    size = _LAST_DAY - _FIRST_DAY + 1
    while True:  # a month-first date must come out as one that reads so again, and others as others
        day = _FIRST_DAY + permuted(day - _FIRST_DAY, size, key, kind, back)
        new = datetime.date.fromordinal(day)
        if order == (0, 1, 2) or order == (2, 1, 0) or new.day > 12:
            break
    values = dict(zip(order, (f"{new.year:04}", f"{new.month:02}", f"{new.day:02}")))
    return _fill(re.sub(r"\d+", lambda m: "0" * (4 if len(m[0]) == 4 else 2), found), "".join(values[i] for i in range(3)))


def _mail(found: str, key: bytes, back: bool) -> str:
    name, _, host = found.rpartition("@")
    return f"{_permute_text(name, key, 'mail', back)}@{host}"


def _access_key(found: str, key: bytes, back: bool) -> str:
    return found[:4] + _permute_text(found[4:], key, "access", back)


#: Country codes of two digits; 1 and 7 have one digit, all others three.
TWO_DIGIT_CODES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
#: Characters of an IBAN, and the countries where it has so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(f"(?:{countries.replace(' ', '|')})\\d\\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())

#: What each kind looks like; the function beside it checks a find and makes the pseudonym.
KINDS = {
    "email": (r"[A-Za-z0-9][A-Za-z0-9._%+\-]{0,63}@[A-Za-z0-9](?:[A-Za-z0-9\-]*\.)+[A-Za-z]{2,}", _mail),
    "phone": (r"(?<![\w+])(?:\+1[ .\-]?)?\(\d{3}\) ?\d{3}[ .\-]\d{4}(?!\w)|(?<![\w+])(?:\+1[ .\-]?)?\d{3}[.\-]\d{3}[.\-]\d{4}(?!\w)", _phone),
    "phone_abroad": (r"(?<![\w+])\+[1-9]\d{0,2}[ .\-/]?(?:\(\d{1,5}\)[ .\-/]?)?\d(?:[ .\-/]?\d){3,13}(?!\w)", _international),
    "iban": (rf"(?<!\w)(?=[A-Z][A-Z]\d\d)(?:{_IBANS})(?!\w)", _iban),
    "card": (r"(?<![\w.\-])(?:4\d{3}|5[1-5]\d\d|2[2-7]\d\d|6011|65\d\d)(?:[ \-]?\d{4}){3}(?![\w\-])|(?<![\w.\-])3[47]\d\d[ \-]?\d{6}[ \-]?\d{5}(?![\w\-])", _card),
    "social": (r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-])", _social),
    "ipv4": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    "date": (r"(?<![\w\-/.])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w\-/]|\.\d)", _date),
    "access_key": (r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)", _access_key),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
_HINT = re.compile(r"[0-9@]|AKIA")


def pseudonymised(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with pseudonyms, and the kinds replaced, in order."""
    kinds: list[str] = []

    def replace(match: re.Match) -> str:
        new = KINDS[match.lastgroup][1](match[0], key, back)
        if new is None:
            return match[0]
        kinds.append(match.lastgroup)
        return new

    return (_ANY.sub(replace, text), kinds) if _HINT.search(text) else (text, kinds)


def _replacer(key: bytes, back: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if text is None else pseudonymised(text, key, back) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.list_(pa.string()))],
                                  names=["doc_id", "text", "replaced"])

    return replace


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``doc_id``, the ``text`` with pseudonyms and the kinds ``replaced``, for every row."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_replacer(key, back), "doc_id long, text string, replaced array<string>")


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with personal data replaced under the sample key."""
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet"), SAMPLE_KEY)
