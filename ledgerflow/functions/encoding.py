"""Repair of UTF-8 text that was read as Latin-1 (``Ã§`` for ``ç``).

Text qualifies when every character is in U+0000-U+00FF and the characters,
taken as bytes, form valid UTF-8 that decodes to a different text.  The
validity test is a regular expression over the byte values (RFC 3629
well-formed sequences), evaluated on the JVM with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col

# Well-formed UTF-8 byte sequences (RFC 3629, table 3-7), over characters
# standing for bytes.
_UTF8_SEQUENCE = (
    r"[\x00-\x7F]"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
# The possessive repeat takes a text of any length without recursion.
VALID_UTF8_BYTES = rf"\A(?:{_UTF8_SEQUENCE})*+\z"
HAS_HIGH_BYTE = r"[\x80-\xFF]"


def is_mojibake(c: Column | str) -> Column:
    """True when the text is UTF-8 bytes shown as Latin-1 characters."""
    col = _col(c)
    return col.rlike(VALID_UTF8_BYTES) & col.rlike(HAS_HIGH_BYTE)


def repair_mojibake(c: Column | str) -> Column:
    """The UTF-8 decoding of a mis-read text, or NULL when it does not qualify."""
    col = _col(c)
    return F.when(is_mojibake(col), F.decode(F.encode(col, "ISO-8859-1"), "UTF-8"))
