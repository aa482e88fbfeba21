"""Funding-source codes.

Ledger texts name a source as ``<code> - <name>``, typed by hand: padded,
upper-cased, with accents stripped or mis-encoded, zero-padded codes or no
spaces around the dash.  Only the leading code identifies the source.  The
code of a text is its leading run of ASCII digits after stripping
U+0000-U+0020 and the no-break space at both ends; two codes are the same
when their integer values are equal, so ``0100`` matches ``100``.  Codes are
compared as digit strings without leading zeros, which is exact for any
length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import CONTROL_AND_NBSP, _col

# The characters stripped from a text's start, as members of a regular expression's class.
_PADDING = "".join(f"\\x{ord(char):02x}" for char in CONTROL_AND_NBSP)


def _integer_key(c: Column | str, padding: str = "") -> Column:
    """The digits after padding and leading zeros; of zeros alone, the last one stays."""
    return F.nullif(F.regexp_extract(_col(c), rf"^{padding}0*([0-9]+)", 1), F.lit(""))


def source_code_key(c: Column | str) -> Column:
    """The integer value of a text's leading code, as canonical digit text, or NULL."""
    return _integer_key(c, f"[{_PADDING}]*")


def catalog_code(c: Column | str) -> Column:
    """The same key for a catalog code, so the two can be joined."""
    return _integer_key(c)
