"""Column expressions: built-in Spark functions only, so every one of them
stays inside whole-stage code generation."""

from ledgerflow.functions.amounts import (
    amount_as_double, nan_to_null, normalize_number, parse_amount, parse_plain_decimal)
from ledgerflow.functions.codes import catalog_code, source_code_key
from ledgerflow.functions.text import clean_text, strip_controls
