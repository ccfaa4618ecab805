"""Format-preserving pseudonyms for personal data in texts.

A value is found by its pattern and confirmed by its own rules (check digits,
ranges, the calendar).  A keyed Feistel network then permutes it within the
set of values of the same format.  The same value gets the same pseudonym in
every document, however it is punctuated, and no table of values is kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmstar.llm.common import text_slices

_ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099


class Feistel:
    """Keyed permutations of 0 .. size-1, one for each ``kind`` of value."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _draw(self, kind: str, turn: int, value: int, below: int) -> int:
        said = f"{kind}|{turn}|{below}|{value}".encode()
        wide = below.bit_length() // 8 + 9  # so many bytes that the remainder is even
        return int.from_bytes(hashlib.shake_256(self.key + said).digest(wide), "big") % below

    def permute(self, kind: str, value: int, size: int, allowed: Callable[[int], bool] = lambda _: True) -> int:
        """The pseudonym of ``value``; walks on while it is out of range or not allowed."""
        low = max(2, int(size ** 0.5))
        high = -(-size // low)
        while True:
            a, b = divmod(value, low)
            for turn in range(0, _ROUNDS, 2):
                a = (a + self._draw(kind, turn, b, high)) % high
                b = (b + self._draw(kind, turn + 1, a, low)) % low
            value = a * low + b
            if value < size and allowed(value):
                return value


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits and capital letters replaced in order."""
    left = iter(digits)
    return re.sub(r"[0-9A-Z]", lambda _: next(left), text)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _valid_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


#: Digits with at most one space or hyphen between them, and how cards are usually grouped.
_DIGIT_RUN = re.compile(r"(?<![0-9.+])[0-9](?:[ -]?[0-9]){12,}")
_CARD_GROUPS = re.compile(r"[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}(?:\1[0-9]{1,3})?|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}")


def _cards(text: str) -> Iterator[re.Match]:
    """Valid card numbers in runs of digits, the likeliest of each run first; they may overlap.

    A run may also hold a card's neighbours, such as its expiry date.  Every
    part between separators is tried.  Only a whole run may have groups of one
    or two digits before its last group: rows of small numbers are no cards.
    """
    for run in _DIGIT_RUN.finditer(text):
        groups = [(run.start() + g.start(), run.start() + g.end()) for g in re.finditer(r"[0-9]+", run[0])]
        found = []
        for i, (start, _) in enumerate(groups):
            digits = ""
            for j, (low, end) in enumerate(groups[i:], i):
                digits += text[low:end]
                if len(digits) > 19:
                    break
                if _valid_card(digits):
                    usual = _CARD_GROUPS.fullmatch(text, start, end) is not None
                    if usual or end - start == len(run[0]) or all(b - a > 2 for a, b in groups[i:j]):
                        found.append((not usual, digits[0] not in "3456", -len(digits), start, end))
        for *_, start, end in sorted(found):
            yield re.compile(r"[0-9 -]+").fullmatch(text, start, end)


#: An account number, and the groups of capital letters and digits after it that may belong to it.
_IBAN_RUN = re.compile(r"(?<![0-9A-Za-z.])(?=([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)(?![0-9A-Za-z]))")


def _iban_rest(country: str, check: str, body: str) -> int:
    """What modulo 97 leaves of an IBAN, with letters as the numbers from 10; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in body + country) + check) % 97


def _ibans(text: str) -> Iterator[re.Match]:
    """Valid IBANs, without words and numbers that follow them."""
    for run in _IBAN_RUN.finditer(text):
        start, end = run.span(1)
        while end > start:
            packed = text[start:end].replace(" ", "")
            if len(packed) >= 15 and _iban_rest(packed[:2], packed[2:4], packed[4:]) == 1:
                yield re.compile(r"[0-9A-Z ]+").fullmatch(text, start, end)
                break
            end = text.rfind(" ", start, end)


#: A credential's name, then its value: in quotes up to the closing one, else up to white space, without punctuation at its end.
_CREDENTIAL = re.compile(
    r"""(?ix) ((?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)["']?\s*([=:])\s*)
    (?: "([^"\r\n]{4,})" | '([^'\r\n]{4,})' | ([^\s"'][^\s]{2,}[^\s"'.,;:!?)\]}>]) )""")


class Pseudonyms:
    """Finds and replaces values in one text after another."""

    def __init__(self, key: bytes):
        self.feistel = Feistel(key)
        edge, end = r"(?<![0-9A-Za-z.])", r"(?![0-9A-Za-z])"
        #: Search and replacement of each kind, in the order in which they are tried.
        self.kinds: dict[str, tuple[Callable[[str], Iterator[re.Match]], Callable[[re.Match], str | None]]] = {
            "credential": (_CREDENTIAL.finditer, self._credential),
            "email": (re.compile(r"(?<![\w.+%-])([A-Za-z0-9][\w.+%-]{0,63})@((?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})(?![\w-])").finditer, self._email),
            "iban": (_ibans, self._iban),
            "card": (_cards, self._card),
            "date": (re.compile(rf"{edge}(?:([0-9]{{4}})([-/.])([0-9]{{2}})\2([0-9]{{2}})|([0-9]{{2}})([-/.])([0-9]{{2}})\6([0-9]{{4}})){end}").finditer, self._date),
            "address": (re.compile(r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])").finditer, self._address),
            "social": (re.compile(rf"{edge}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{end}").finditer, self._social),
            "phone": (re.compile(r"(?<![0-9A-Za-z.+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}|\([0-9]{3}\) ?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4})(?![0-9]|[.-][0-9])").finditer, self._phone),
        }

    def _characters(self, kind: str, text: str) -> str:
        """Letters become letters of the same case and digits digits; the rest stays."""
        radix = [26 if "a" <= c.lower() <= "z" else 10 if c in "0123456789" else 1 for c in text]
        value, size = 0, 1
        for c, r in zip(text, radix):
            if r > 1:
                value, size = value * r + (ord(c.lower()) - 97 if r == 26 else int(c)), size * r
        if size == 1:
            return text
        value = self.feistel.permute(f"{kind}{radix}", value, size)
        out = []
        for c, r in zip(reversed(text), reversed(radix)):
            if r == 1:
                out.append(c)
                continue
            value, digit = divmod(value, r)
            new = chr(97 + digit) if r == 26 else str(digit)
            out.append(new.upper() if c.isupper() else new)
        return "".join(reversed(out))

    def _number(self, kind: str, digits: str, allowed: Callable[[str], bool] = lambda _: True) -> str:
        n = len(digits)
        new = self.feistel.permute(f"{kind}{n}", int(digits), 10 ** n, lambda v: allowed(f"{v:0{n}d}"))
        return f"{new:0{n}d}"

    def _credential(self, m: re.Match) -> str | None:
        """After a colon, which is common in prose, only values with a digit count."""
        value = m[3] or m[4] or m[5]
        if m[2] == ":" and not re.search(r"[0-9]", value):
            return None
        start = m.start(m.lastindex) - m.start()
        return m[0][:start] + self._characters("credential", value) + m[0][start + len(value):]

    def _email(self, m: re.Match) -> str:
        host, _, top = m[2].lower().rpartition(".")
        return f"{self._characters('mailbox', m[1].lower())}@{self._characters('host', host)}.{top}"

    def _card(self, m: re.Match) -> str:
        body = self._number("card", _digits(m[0])[:-1], lambda d: len(set(d)) > 1)
        return _refill(m[0], body + luhn_digit(body))

    def _iban(self, m: re.Match) -> str:
        """The country stays; letters of the account become letters and digits digits."""
        packed = m[0].replace(" ", "")
        country, body = packed[:2], packed[4:]
        body = self._number("iban" + country, body) if body.isdigit() else self._characters("iban" + country, body)
        check = 98 - _iban_rest(country, "00", body)
        return country + _refill(m[0][2:], f"{check:02d}{body}")

    def _date(self, m: re.Match) -> str | None:
        if m[1]:
            order, mark = [int(m[1]), int(m[3]), int(m[4])], m[2]
        else:  # day first, or month first where only that is a date
            order, mark = [int(m[8]), int(m[7]), int(m[5])], m[6]
        swapped = not m[1] and (mark == "/" or order[1] > 12) and int(m[5]) <= 12
        if swapped:
            order[1:] = reversed(order[1:])
        try:
            day = date(*order).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < _DAYS:
            return None
        new = date.fromordinal(_FIRST_DAY + self.feistel.permute("date", day, _DAYS))
        form = f"%Y{mark}%m{mark}%d" if m[1] else f"%m{mark}%d{mark}%Y" if swapped else f"%d{mark}%m{mark}%Y"
        return new.strftime(form)

    def _address(self, m: re.Match) -> str | None:
        """Addresses of single hosts stay such addresses, and multicast and reserved ones stay among themselves."""
        parts = [int(x) for x in m[0].split(".")]
        if max(parts) > 255:
            return None
        value, host = int.from_bytes(bytes(parts), "big"), 0 < parts[0] < 224
        return ".".join(map(str, self.feistel.permute("address", value, 1 << 32, lambda v: (0 < v >> 24 < 224) == host).to_bytes(4, "big")))

    def _social(self, m: re.Match) -> str | None:
        valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        digits = _digits(m[0])
        return _refill(m[0], self._number("social", digits, valid)) if valid(digits) else None

    def _phone(self, m: re.Match) -> str | None:
        """The country code stays.  North American numbers with valid area and exchange codes keep valid ones."""
        code = re.match(r"\+(1(?=[^0-9]|[0-9]{10}$)|[0-9]{1,3}(?=[^0-9])|[0-9]{2})", m[0])
        head = code[0] if code else ""
        digits = _digits(m[0][len(head):])
        # Some countries have five or six digits; without a set-off country code that may be a decimal number.
        if len(digits) < (5 if re.match(r"\+[0-9]{3}[ -]", m[0]) else 7):
            return None
        american = len(digits) == 10 and head in ("", "+1")
        valid = lambda d: not american or (d[0] > "1" and d[3] > "1")
        return head + _refill(m[0][len(head):], self._number("phone", digits, lambda d: valid(d) == valid(digits)))

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and the number of values replaced by kind."""
        taken: list[tuple[int, int, str, str]] = []
        covered = bytearray(len(text))
        for kind, (search, new) in self.kinds.items():
            if kind == "email" and "@" not in text:
                continue
            for m in search(text):
                start, end = m.span()
                if covered.find(1, start, end) < 0 and (value := new(m)) is not None:
                    taken.append((start, end, value, kind))
                    covered[start:end] = b"\1" * (end - start)
        out, at, counts = [], 0, {}
        for a, b, value, kind in sorted(taken):
            out += text[at:a], value
            at, counts[kind] = b, counts.get(kind, 0) + 1
        return "".join(out) + text[at:], counts


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the map ``replaced`` (values by kind).

    Kinds are payment cards, IBANs, telephone and social security numbers,
    network addresses, dates, e-mail addresses and the values of passwords
    and keys.  Texts without any are unchanged.  A null text stays null.
    Other columns are kept; one named ``replaced`` is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "replaced")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, some = Pseudonyms(key.encode()), re.compile(r"[0-9@=]")
        for batch in text_slices(batches):
            found = [names.replace(t) if t and some.search(t) else (t, {}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([t for t, _ in found], pa.string()),
                 pa.array([list(n.items()) for _, n in found], pa.map_(pa.string(), pa.int32()))],
                [*kept, "text", "replaced"])

    return rows.mapInArrow(work, T.StructType([*rows.schema, T.StructField("replaced", T.MapType(T.StringType(), T.IntegerType()))]))
