"""Text cleaning.

Delivered text carries padding, tabs and stray control characters at its
ends.  Cleaning removes every character from U+0000 to U+0020 at both ends
and turns what is left empty into NULL; nothing inside the text changes.
Spark's ``trim`` with an explicit character set does this in one pass, without
a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text: U+0000 to U+0020.
CONTROL_CHARS = "".join(chr(code) for code in range(0x00, 0x21))
# The same set plus the no-break space U+00A0, for reading source codes.
CONTROL_AND_NBSP = CONTROL_CHARS + " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str, chars: str = CONTROL_CHARS) -> Column:
    """Remove the given characters (U+0000-U+0020 by default) from both ends.

    Most text needs no stripping, and trimming with a character set costs far
    more than a look at the two end characters, so the trim runs only when an
    end character is U+0020 or below (or another character of ``chars``).
    """
    col = _col(c)
    first, last = F.substring(col, 1, 1), F.substring(col, -1, 1)
    needs = (first <= F.lit(" ")) | (last <= F.lit(" "))
    for extra in sorted(set(chars) - set(CONTROL_CHARS)):
        needs = needs | (first == F.lit(extra)) | (last == F.lit(extra))
    return F.when(needs, F.trim(col, F.lit(chars))).otherwise(col)


def clean_text(c: Column | str) -> Column:
    """Strip U+0000-U+0020 from both ends; empty text becomes NULL."""
    return F.nullif(strip_controls(c), F.lit(""))
