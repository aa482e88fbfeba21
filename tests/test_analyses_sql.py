"""Export, catalog and profile queries against their reference SQL."""

import os

import pytest

from ledgerflow.plans import catalog
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_canonical_source_totals(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(catalog.canonical_source_totals(spark, root), duck(root),
                catalog.CANONICAL_SOURCE_TOTALS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_canonical_revenue_vs_expense(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(catalog.canonical_revenue_vs_expense(spark, root), duck(root),
                catalog.CANONICAL_REVENUE_VS_EXPENSE_SQL)
