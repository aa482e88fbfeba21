"""Amount parsing.

Amounts arrive as locale text: '.' groups thousands and ',' marks decimals
(``1.234,56``).  Parsing strips control characters at the ends, deletes every
'.', turns every ',' into '.', and reads what remains as a decimal numeral
(sign, fraction and exponent allowed), rounded half up to two places.
Anything else -- ``NaN``, ``Infinity``, ``R$ 10,00``, ``(10,00)``, ``10,00-``,
``1,2,3``, or a value with more integer digits than the type holds -- becomes
NULL instead of failing the job.  Digit grouping is not checked, so ``12.34``
reads as 1234; parse once only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col, clean_text, strip_controls
from ledgerflow.ledgers import AMOUNT_TYPE

# A plain decimal numeral: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  ASCII digits only.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An amount typed with the dot as decimal mark, which parsing reads too large.
DOT_DECIMAL = r"\A[+-]?[0-9]+\.[0-9]{1,2}\z"
# Special floating-point spellings accepted when reading amounts as DOUBLE.
FLOAT_SPECIAL = r"^(NaN|[+-]?Infinity)$"


def normalize_number(c: Column | str) -> Column:
    """Delete every '.', then turn every ',' into '.'; nothing else changes.

    ``translate`` maps ',' to '.' and drops '.' in a single pass, which is the
    same as the two replacements one after the other.
    """
    return F.translate(_col(c), ",.", ".")


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def parse_plain_decimal(c: Column | str, type_: str = AMOUNT_TYPE) -> Column:
    """Read text with '.' as decimal mark as an exact decimal; else NULL.

    Spark reads decimals through ``java.math.BigDecimal`` after dropping
    U+0000-U+0020 at both ends: an optional sign, digits with an optional
    fraction, an optional exponent, rounded half up to the type's scale, and
    NULL on anything else or on overflow.  The one way it goes beyond a plain
    numeral is non-ASCII digits, which the ASCII test rules out; an ASCII
    test is a length comparison, much cheaper than a regular expression.
    """
    text = _col(c)
    return F.when(_is_ascii(text), text.try_cast(type_))


def parse_amount(c: Column | str, type_: str = AMOUNT_TYPE) -> Column:
    """Locale amount text to an exact two-place decimal; unreadable text is NULL.

    Stripping the ends and rewriting the separators commute, and the decimal
    read strips U+0000-U+0020 itself, so no separate strip is needed.  The
    ASCII test looks at the text as delivered, since separators are ASCII;
    the text is then rewritten once and not for each side of the test too.
    """
    text = _col(c)
    return F.when(_is_ascii(text), normalize_number(text).try_cast(type_))


def is_dot_decimal(c: Column | str) -> Column:
    """Whether an amount text uses the dot as its decimal mark (``1234.56``); false for NULL."""
    return F.coalesce(clean_text(c).rlike(DOT_DECIMAL), F.lit(False))


def amount_as_double(c: Column | str) -> Column:
    """Locale amount text read as DOUBLE, keeping NaN and the infinities."""
    text = normalize_number(strip_controls(c))
    readable = text.rlike(NUMERAL) | text.rlike(FLOAT_SPECIAL)
    return F.when(readable, text.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by NULL; infinities and finite values stay."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
