"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph is a line or, inside a long line, a sentence or about 80
characters of one.  A section ends after an empty line or after a paragraph
whose hash says so, which keeps an insertion from moving later sections.  A
section's hash is made of its paragraphs' hashes and the root of the
sections', so equal roots mean equal texts and only branches that differ need
a look to locate an edit.

The fingerprint is the tree in text form: ``root/section:p,p,p/section:p``.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from difflib import SequenceMatcher
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_hexdigest

from ledgerflow.llm.storage import free_memory

_PARAGRAPHS = re.compile(r"[^\n.]{0,80}[^\n. ]*[.]*(?:\n+| *)").findall
#: One paragraph in so many ends a section.
SECTION = 16
#: Characters of a paragraph's or section's hash.
HASH = 16


def fingerprint(text: str) -> str:
    """The tree of one text; the root covers every byte, so even white space changes it."""
    sections: list[list[str]] = [[]]
    for paragraph in _PARAGRAPHS(text):
        if not paragraph:
            continue
        content = paragraph.encode("utf-8", "surrogatepass")
        sections[-1].append(xxh64_hexdigest(content))
        if paragraph.endswith("\n\n") or xxh32_intdigest(content, 1) % SECTION == 0:
            sections.append([])
    branches = [f"{xxh64_hexdigest(joined)}:{joined}" for s in sections if s for joined in [",".join(s)]]
    root = blake2b("".join([b[:HASH] for b in branches]).encode(), digest_size=16).hexdigest()
    return "/".join([root, *branches])


def _branches(tree: str) -> list[tuple[str, list[str]]]:
    return [(b[:HASH], b[HASH + 1:].split(",")) for b in tree.split("/")[1:]]


def likeness(one: str, other: str) -> float:
    """The share of paragraphs that two fingerprints have in common, from 0 to 1 (equal texts)."""
    if one[:32] == other[:32]:
        return 1.0
    left, right = _branches(one), _branches(other)
    size = sum(len(p) for _, p in left) + sum(len(p) for _, p in right)
    equal = Counter(h for h, _ in left) & Counter(h for h, _ in right)
    common = 0
    rest: list[Counter] = []
    for tree in (left, right):
        spare, paragraphs = equal.copy(), Counter()
        for h, inside in tree:
            if spare[h] > 0:  # an equal branch needs no look inside
                spare[h] -= 1
                common += len(inside)
            else:
                paragraphs.update(inside)
        rest.append(paragraphs)
    common += 2 * (rest[0] & rest[1]).total()
    return min(common / size, 1 - 1e-9) if size else 0.0


class Edit(NamedTuple):
    """A paragraph's places in the first and the second text; None where a text lacks it."""

    kind: str
    section: int | None
    paragraph: int | None
    other_section: int | None
    other_paragraph: int | None


def _changes(left: list, right: list) -> list[tuple[slice, slice]]:
    """The stretches of both lists between the items that are equal in order."""
    return [(slice(a, b), slice(c, d)) for step, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes()
            if step != "equal"]


def edits(one: str, other: str) -> list[Edit]:
    """The paragraphs ``removed`` from the first text, ``inserted`` in the second or ``moved`` between them."""
    if one[:32] == other[:32]:
        return []
    left, right = ([(h, [(i, j, p) for j, p in enumerate(inside)]) for i, (h, inside) in enumerate(_branches(tree))]
                   for tree in (one, other))
    gone: list[tuple[int, int, str]] = []
    arrived: dict[str, deque] = {}
    for old, new in _changes([h for h, _ in left], [h for h, _ in right]):
        before, after = ([place for _, inside in part for place in inside] for part in (left[old], right[new]))
        for removed, inserted in _changes([p for *_, p in before], [p for *_, p in after]):
            gone += before[removed]
            for *place, content in after[inserted]:
                arrived.setdefault(content, deque()).append(place)
    found = []
    for section, paragraph, content in gone:
        if arrived.get(content):
            found.append(Edit("moved", section, paragraph, *arrived[content].popleft()))
        else:
            found.append(Edit("removed", section, paragraph, None, None))
    return found + [Edit("inserted", None, None, *place) for place in sorted(p for ps in arrived.values() for p in ps)]


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of a text column; a NULL text counts as empty."""
    @F.arrow_udf("string")
    def tree(texts: pa.Array) -> pa.Array:
        free_memory()  # what the batch before took
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())  # one text at a time in memory

    return docs.withColumn(into, tree(F.coalesce(text, F.lit(""))))


def with_likeness(docs: DataFrame, one: str, other: str, into: str) -> DataFrame:
    """Adds the likeness of two fingerprint columns; NULL where either is."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        free_memory()
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
        return pa.array([None if a is None or b is None else likeness(a, b) for a, b in pairs], pa.float64())

    return docs.withColumn(into, compare(one, other))


def with_edits(docs: DataFrame, one: str, other: str, into: str = "edits") -> DataFrame:
    """Adds the paragraphs in which the texts of two fingerprint columns differ, with their places in both."""
    @F.pandas_udf("array<struct<kind:string,section:int,paragraph:int,other_section:int,other_paragraph:int>>")
    def places(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else [e._asdict() for e in edits(a, b)]
                          for a, b in zip(left, right)])

    return docs.withColumn(into, places(one, other))
