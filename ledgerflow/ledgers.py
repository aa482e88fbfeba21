"""Names and constants that describe the two ledgers.

The ledgers keep the Portuguese vocabulary of the exports they come from;
everything else in the library uses English names.
"""

from __future__ import annotations

from dataclasses import dataclass

REVENUE = "revenue"
EXPENSE = "expense"
LEDGERS = (REVENUE, EXPENSE)

# Header cells and report names used by the delivered exports and the
# published reports, kept exactly as the budget system writes them.
SOURCE_HEADER = "Fonte de Recursos"
REVENUE_ITEM_HEADER = "Receita"
EXPENSE_ITEM_HEADER = "Despesa"
REVENUE_AMOUNT_PREFIX = "Arrecadado até "
EXPENSE_AMOUNT_HEADER = "Liquidado"
REVENUE_TOTAL_HEADER = "Total Arrecadado"
EXPENSE_TOTAL_HEADER = "Total Liquidado"
REVENUE_REPORT = "maiores_receitas"
EXPENSE_REPORT = "maiores_despesas"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class LedgerSpec:
    """Everything that differs between the revenue and the expense ledger."""

    name: str
    lines_table: str
    item_header: str
    total_header: str
    report_name: str

    @property
    def report_file(self) -> str:
        return f"{self.report_name}.csv"


SPECS = {
    REVENUE: LedgerSpec(REVENUE, "revenue_lines", REVENUE_ITEM_HEADER,
                        REVENUE_TOTAL_HEADER, REVENUE_REPORT),
    EXPENSE: LedgerSpec(EXPENSE, "expense_lines", EXPENSE_ITEM_HEADER,
                        EXPENSE_TOTAL_HEADER, EXPENSE_REPORT),
}


def spec(ledger: str) -> LedgerSpec:
    try:
        return SPECS[ledger]
    except KeyError:
        raise ValueError(f"unknown ledger {ledger!r}; expected one of {LEDGERS}") from None
