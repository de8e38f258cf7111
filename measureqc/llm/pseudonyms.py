"""Replace personal data by format-preserving pseudonyms from a keyed Feistel permutation."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # to 2099-12-31
_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"""(?:AKIA[A-Z0-9]{16}(?![A-Z0-9]))|(?i:(?:password|passwd|pwd|secret|token|api[_-]?key)\b["']?\s*[:=]\s*["']?)[\w+/.-]{8,}""",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": r"(?<![\w-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "tel": r"(?<!\w)\+\d{8,15}(?!\w)",
}
_FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_CARD, _PHONE, _SSN = (re.compile(_PATTERNS[kind]) for kind in ("card", "phone", "ssn"))
# Digits as cards print them: in one piece, in fours, or as 4-6-4 and 4-6-5.
_PRINTED_CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5}")
_TRIGGER = re.compile(r"[0-9@=:]")


def permute(value: int, base: int, length: int, key: bytes, tweak: str, inverse: bool = False) -> int:
    """A keyed permutation of the numbers of ``length`` digits in ``base``: the halves take turns
    in being shifted by a keyed hash of the other half. ``inverse`` undoes it."""
    size = (base ** (length // 2), base ** (length - length // 2))
    half = [value // size[1], value % size[1]]
    for turn in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        to = turn % 2
        said = f"{tweak}|{base}|{length}|{turn}|{half[1 - to]}".encode()
        shift = int.from_bytes(blake2b(said, key=key, digest_size=16 + length).digest(), "big")
        half[to] = (half[to] + (-shift if inverse else shift)) % size[to]
    return half[0] * size[1] + half[1]


def _within(value: int, count: int, key: bytes, tweak: str, inverse: bool = False) -> int:
    """A permutation of 0 .. count-1: walk on in the next power of two until back inside."""
    bits = (count - 1).bit_length()
    value = permute(value, 2, bits, key, tweak, inverse)
    while value >= count:
        value = permute(value, 2, bits, key, tweak, inverse)
    return value


def _digits(text: str, key: bytes, tweak: str, inverse: bool) -> str:
    return str(permute(int(text), 10, len(text), key, tweak, inverse)).zfill(len(text)) if text else text


def _refill(shape: str, chars: str) -> str:
    """``chars`` in the places of ``shape``'s letters and digits."""
    left = iter(chars)
    return "".join(next(left) if c.isalnum() else c for c in shape)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _letters_and_digits(text: str, key: bytes, tweak: str, inverse: bool) -> str:
    """Permute ASCII digits, lower-case and upper-case letters, each among themselves."""
    out = list(text)
    for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        at = [i for i, c in enumerate(text) if c in alphabet]
        if at:
            n = len(alphabet)
            value = 0
            for i in at:
                value = value * n + alphabet.index(text[i])
            value = permute(value, n, len(at), key, tweak, inverse)
            for i in reversed(at):
                value, rest = divmod(value, n)
                out[i] = alphabet[rest]
    return "".join(out)


def _email(text: str, key: bytes, inverse: bool) -> str:
    local, _, domain = text.partition("@")
    return f"{_letters_and_digits(local, key, 'email', inverse)}@{domain}"


def _secret(text: str, key: bytes, inverse: bool) -> str:
    value = re.search(r"(?:AKIA)?([\w+/.-]+)$", text)
    return text[: value.start(1)] + _letters_and_digits(value[1], key, "secret", inverse)


def _ip(text: str, key: bytes, inverse: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2, 32, key, "ip", inverse).to_bytes(4, "big")))


def _date(text: str, key: bytes, inverse: bool) -> str | None:
    shapes = ["%Y-%m-%d"] if text[4] == "-" else [f"%d{text[2]}%m{text[5]}%Y", f"%m{text[2]}%d{text[5]}%Y"]
    for shape in shapes:
        try:
            day = dt.datetime.strptime(text, shape).date().toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        while True:
            day = _within(day, _DAYS, key, "date", inverse)
            new = dt.date.fromordinal(_FIRST_DAY + day)
            # A date is read month first only if its day cannot be a month, and stays such a date.
            if shape == shapes[0] or new.day > 12:
                return new.strftime(shape)
    return None


def _card(text: str, key: bytes, inverse: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn(digits):
        return None
    body = _digits(digits[:-1], key, "card", inverse)
    return _refill(text, body + str(-_luhn(body + "0") % 10))


def _iban(text: str, key: bytes, inverse: bool) -> str | None:
    chars = text.replace(" ", "")
    value = lambda s: int("".join(str(int(c, 36)) for c in s))
    if value(chars[4:] + chars[:4]) % 97 != 1:
        return None
    account = _letters_and_digits(chars[4:], key, "iban", inverse)
    check = 98 - value(account + chars[:2] + "00") % 97
    return _refill(text, f"{chars[:2]}{check:02d}{account}")


def _phone(text: str, key: bytes, inverse: bool) -> str:
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+", text)
    start = code.end() if code else 0
    return text[:start] + _refill(text[start:], _digits(re.sub(r"\D", "", text[start:]), key, "phone", inverse))


_KINDS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email, "secret": _secret, "ip": _ip, "date": _date, "card": _card, "iban": _iban, "phone": _phone,
    "ssn": lambda t, key, inverse: _refill(t, _digits(t.replace("-", ""), key, "ssn", inverse)), "tel": _phone,
}


def replace_values(text: str, key: bytes, inverse: bool = False) -> tuple[str, list[str]]:
    """The text with its validated values replaced, and the kind of each."""
    if not _TRIGGER.search(text):
        return text, []
    out, kinds, tried, done, at = [], [], [], 0, 0
    while m := _FOUND.search(text, at):
        tried = [t for t in tried if t[2] > m.start()]
        for kind, start, end in _readings(text, m):
            new = _KINDS[kind](text[start:end], key, inverse)
            if new is None:
                tried.append((kind, start, end))
                continue
            # Walk on until the readings tried before fail again, so that the way back finds the same value.
            while any(_KINDS[k]((text[a:start] + new + text[end : max(b, end)])[: b - a], key, inverse) is not None for k, a, b in tried):
                new = _KINDS[kind](new, key, inverse)
            out += [text[done:start], new]
            kinds.append("phone" if kind == "tel" else kind)
            tried, done, at = [], end, end
            break
        else:
            at = _next_start(text, m)
    return "".join([*out, text[done:]]), kinds


def _readings(text: str, m: re.Match) -> Iterator[tuple[str, int, int]]:
    """The kinds and places that a match may stand for: all of it, its shorter beginnings up to a separator,
    and for digits that are not printed like a card a phone or social security number."""
    kind, start = m.lastgroup, m.start()
    yield kind, start, m.end()
    if kind == "card":
        yield from ((kind, start, end) for end in _printed_ends(text, m) if end < m.end())
        if not any(_printed_ends(text, m)):
            limit = _later_card(text, m) or len(text)
            for other, pattern in (("phone", _PHONE), ("ssn", _SSN)):
                if (found := pattern.match(text, start)) and found.end() <= limit:
                    yield other, start, found.end()
    elif kind == "iban":
        cuts = [start + k for k, c in enumerate(m[0]) if c == " "]
        yield from ((kind, start, end) for end in reversed(cuts) if end - start - text.count(" ", start, end) >= 12)


def _printed_ends(text: str, m: re.Match) -> Iterator[int]:
    """Where a card that begins with this match may end, the longest first."""
    for end in [m.end(), *(m.start() + k for k in range(len(m[0]) - 1, 0, -1) if m[0][k] in " -")]:
        if _PRINTED_CARD.fullmatch(text, m.start(), end):
            yield end


def _later_card(text: str, m: re.Match) -> int | None:
    """Where a valid card begins behind the first separator of the match."""
    for at in range(m.start() + 1, m.end()):
        if text[at - 1] == " " and (card := _CARD.match(text, at)):
            if any(not _luhn(re.sub(r"\D", "", text[at:end])) for end in _printed_ends(text, card)):
                return at
    return None


def _next_start(text: str, m: re.Match) -> int:
    """Where to search on behind a match that stands for nothing: it may have begun too early."""
    if m.lastgroup not in ("card", "iban"):
        return m.end()
    if at := _later_card(text, m):
        return at
    if m.lastgroup == "card" and not any(_printed_ends(text, m)):
        return m.start() + 1 + next((k for k, c in enumerate(m[0]) if c in " -"), len(m[0]) - 1)
    return m.end()


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", out: str = "replaced") -> DataFrame:
    """Replace personal data in each whole text and add the kinds replaced, as ``array<string>``.

    Found are e-mail addresses, phone numbers, payment cards (Luhn), IBANs (mod 97), IPv4 addresses,
    dates, social security numbers, and secrets such as access keys and passwords. A number that fails its
    check is left as it is, unless a part of it, up to a separator, is a value of its own. Each value is permuted by ``key`` within its own format, and check
    digits are computed again, so the same value has the same pseudonym in every document, and
    who holds the key can turn them back. ``key`` has 16 to 64 bytes. Country codes, mail domains and key prefixes stay.
    Null texts stay null. All columns of ``docs`` stay; an ``out`` column that exists is replaced.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    @F.arrow_udf("struct<text:string,kinds:array<string>>")
    def swapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [replace_values(t.as_py() or "", key) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string()))],
                ["text", "kinds"])

    found = docs.withColumn("_swapped", swapped(F.col(text_col)))
    return (
        found.withColumn(out, F.col("_swapped.kinds"))
        .withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.col("_swapped.text"))).drop("_swapped")
    )
