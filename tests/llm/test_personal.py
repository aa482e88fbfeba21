"""Personal data found from anchors against regular expressions run over whole texts.

All names, numbers and addresses here are made up for the tests.
"""

import random
import re

import pytest

from ledgerflow.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": kind == "ip" and all(int(n) <= 255 for n in m[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                found.append((m.start(), rank, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_kinds_match_plain_patterns():
    rng = random.Random(4)
    bits = ["@", "@", ".", ".", "-", " ", "  ", "+", "+", "(", ")", "a", "Ä", "水", "😀", "b.c", "x@y.z", "1", "25", "256",
            "0007", "4111111111111111", "4111-1111-1111-1111", "1.2.3.4", "+49 (30) 123456", "\n", "555", "_%", "0" * 8]
    for _ in range(60_000):
        text = "".join(rng.choices(bits, k=rng.randrange(14)))
        assert [s for s in personal.find_spans(text) if s[0] in PATTERNS] == plain(text), text


@pytest.mark.parametrize("text,kind,entry", [
    ("see ftp://ann:pw@files.example.com/x", "login", "ftp://ann:pw@files.example.com"),
    ("IBAN: GB82 WEST 1234 5698 7654 32 by May", "account", "GB82 WEST 1234 5698 7654 32"),
    ("Kontonummer 123-456-789 ist neu", "account", "123-456-789"),
    ("Passport No. X1234567.", "account", "X1234567"),
    ("my account of 12345678", None, None), ("IBAN DE00 1234 5678 9012 3456 00", None, None),
    ("discount 1234567", None, None), ("ibans 12345", None, None), ("http://example.com/a@b", None, None)])
def test_further_kinds(text, kind, entry):
    found = [(k, text[a:b]) for k, a, b in personal.find_spans(text) if k in ("login", "account")]
    assert found == ([(kind, entry)] if kind else [])


def test_long_texts_take_one_pass():
    text = "1" * 300_000 + " " + "a" * 300_000 + "@b " + "+1" + " " * 300_000 + "1.2." * 100_000 + "0" * 5_000
    assert personal.find_spans(text)[-1][0] == "ip"


def test_table_keeps_rows_and_columns(spark):
    rows = [(1, None, "clash"), (2, "", None), (3, "Ä a.b@c.de, a.b@c.de", "x"), (3, "Ä a.b@c.de, a.b@c.de", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    got = personal.find(docs).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.personal] for r in got] == [[], [], *[[("email", 2, 10), ("email", 12, 20)]] * 2]
    masked = personal.mask(docs).orderBy("doc_id").collect()
    assert [r.text for r in masked] == [None, "", "Ä <email>, <email>", "Ä <email>, <email>"]
    assert [r.personal for r in masked] == ["clash", None, "x", "x"]
    assert personal.find(docs.limit(0)).collect() == []
