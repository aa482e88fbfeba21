"""Personal data in texts, found from anchors.

An Aho-Corasick automaton passes over each text once and stops at what personal
data cannot do without: the at-sign of an e-mail address, the plus of a phone
number, a dot between digits, seven digits in a row, ``://``, and words such as
"IBAN" that announce an identifier.  From each anchor a parser walks to the
borders of the entry and checks it.  An entry belongs to its first anchor;
later anchors inside it are passed over.

===========  =====================================================================
``email``    local part, ``@``, and a domain of two labels or more
``ip``       four numbers up to 255 joined by dots
``card``     14 to 19 digits, singly spaced or hyphenated, that pass the Luhn test
``phone``    ``+`` and 10 to 15 digits with blanks, brackets, dots and hyphens
``login``    a web address that holds a user name, as in ``ftp://ann:pw@host/``
``account``  an account, tax or passport number after a word that announces one;
             after "IBAN" it must pass that number's own check
===========  =====================================================================
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
#: Words that announce the number of an account or a document, in lower case.
CUES = ("iban", "account", "acct", "passport", "social security", "ssn", "tax id", "tax number",
        "konto", "kontonummer", "reisepass", "steuernummer", "cuenta", "pasaporte", "nif", "dni",
        "compte", "passeport", "numéro fiscal")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_dotted = re.compile(r"[0-9]+(?:\.[0-9]+)*").match
_spaced = re.compile(r"[0-9](?:[ -]?[0-9])*").match
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
_login = re.compile(r"://[^\s/?#@\"'<>]+@[^\s/?#@\"'<>]+").match
_scheme = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,19}$").search
_lead = re.compile(r"(?:\s*(?:number|no|nr|nummer|número|numéro)\b\.?)?\s*[:=#]?\s*", re.IGNORECASE).match
_number = re.compile(r"[A-Za-z]{0,3}[0-9][0-9A-Za-z]*(?:[ .-][0-9A-Za-z]*[0-9][0-9A-Za-z]*)*").match
_iban = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[0-9A-Za-z]){11,30}").match

#: One character for each of the text's: digits become 0, hyphens blanks and A-Z lower case.
_SIMPLE = bytes.maketrans(b"123456789-ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"000000000 abcdefghijklmnopqrstuvwxyz")


def _automaton() -> Automaton:
    found = Automaton()
    anchors = {"@": "email", "0.0": "ip", "+0": "phone", "://": "login"}
    anchors |= {"0" + "".join(gap + "0" for gap in gaps): "card" for gaps in product(("", " "), repeat=6)}
    anchors |= {cue: "account" for cue in CUES}
    for anchor, kind in anchors.items():
        found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


_anchors = _automaton()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _iban_holds(number: str) -> bool:
    """Whether the number is 1 modulo 97 with its country moved to the end and letters read as 10 to 35."""
    plain = re.sub("[ -]", "", number)
    return len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _email(text: str, at: int, end: int, free: int) -> Iterator[tuple[int, int, bool]]:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _domain(text, at + 1) if start < at else None
    if domain:
        yield start, domain.end(), True


def _ip(text: str, at: int, end: int, free: int) -> Iterator[tuple[int, int, bool]]:
    while at > free and text[at - 1] in _DIGITS:
        at -= 1
    numbers = _dotted(text, at)[0].split(".")
    for i in range(0, len(numbers), 4):
        four = numbers[i:i + 4]
        stop = at + sum(map(len, four)) + len(four) - 1
        yield at, stop, len(four) == 4 and all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in four)
        at = stop + 1


def _card(text: str, at: int, end: int, free: int) -> Iterator[tuple[int, int, bool]]:
    digits = _spaced(text, at)
    plain = re.sub("[ -]", "", digits[0])
    yield at, digits.end(), 14 <= len(plain) <= 19 and _luhn(plain)


def _plus(text: str, at: int, end: int, free: int) -> Iterator[tuple[int, int, bool]]:
    phone = _phone(text, at)
    if phone:
        yield at, phone.end(), 10 <= sum(map(_DIGITS.__contains__, phone[0])) <= 15


def _user_address(text: str, at: int, end: int, free: int) -> Iterator[tuple[int, int, bool]]:
    scheme, rest = _scheme(text[max(free, at - 20):at]), _login(text, at)
    if scheme and rest:
        yield at - len(scheme[0]), rest.end(), True


def _account(text: str, at: int, end: int, free: int) -> Iterator[tuple[int, int, bool]]:
    if text[at - 1:at].isalnum() or text[end:end + 1].isalnum():
        return  # the cue is part of a longer word
    start = _lead(text, end).end()
    if text[at:end].lower() == "iban":
        number = _iban(text, start)
        # Words may follow: the number is the longest run of whole groups that passes the check.
        ends = [i for i in range(number.end(), start, -1) if not text[i - 1:i + 1].isalnum() or i == len(text)] if number else []
        yield from [(start, i, True) for i in ends if text[i - 1].isalnum() and _iban_holds(text[start:i])][:1]
    else:
        number = _number(text, start)
        if number:
            yield start, number.end(), sum(map(_DIGITS.__contains__, number[0])) >= 5


_PARSERS = dict(zip(KINDS, (_email, _ip, _card, _plus, _user_address, _account)))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each entry, in characters, by start and then in the order of ``KINDS``.

    Entries of one kind do not overlap; those of different kinds may.
    """
    found = []
    free = dict.fromkeys(KINDS, 0)  # where the last entry of each kind ended, valid or not
    for last, (kind, length) in _anchors.iter(text.encode("latin-1", "replace").translate(_SIMPLE).decode("latin-1")):
        at = last + 1 - length
        if at >= free[kind]:
            for start, end, valid in _PARSERS[kind](text, at, last + 1, free[kind]):
                free[kind] = end
                if valid:
                    found.append((kind, start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find(docs: DataFrame) -> DataFrame:
    """The documents with ``personal`` added: an array of ``kind``, ``start`` and ``stop`` (exclusive), in characters.

    Whole texts are searched.  A NULL or empty text has no entries.  A column
    that is already named ``personal`` is replaced.
    """
    @F.pandas_udf("array<struct<kind string, start int, stop int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "stop"), s)) for s in find_spans(t)])

    return docs.withColumn("personal", spans(F.coalesce("text", F.lit(""))))


def mask(docs: DataFrame) -> DataFrame:
    """The documents with every entry in ``text`` replaced by its kind in angle brackets.

    Entries that overlap become one, named after the first.  NULL texts stay NULL.
    """
    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(_masked, na_action="ignore")

    return docs.withColumn("text", masked("text"))


def _masked(text: str) -> str:
    parts, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            parts += text[done:start], f"<{kind}>"
        done = max(done, end)
    return "".join(parts) + text[done:]
