"""Every totals query against its reference SQL, on the small and the odd tables."""

import os

import pytest

from ledgerflow.plans import layers, reports
from tests.oracle import assert_same, duck

CASES = [
    (reports.revenue_by_source, reports.REVENUE_BY_SOURCE_SQL),
    (reports.expense_by_source, reports.EXPENSE_BY_SOURCE_SQL),
    (reports.sort_totals, reports.SORT_TOTALS_SQL),
    (reports.top_sources, reports.TOP_SOURCES_SQL),
    (reports.source_share, reports.SOURCE_SHARE_SQL),
    (reports.pareto_sources, reports.PARETO_SOURCES_SQL),
    (reports.headline_totals, reports.HEADLINE_TOTALS_SQL),
    (reports.revenue_vs_expense, reports.REVENUE_VS_EXPENSE_SQL),
    (reports.item_totals_by_source, reports.ITEM_TOTALS_BY_SOURCE_SQL),
    (reports.reversal_totals_by_source, reports.REVERSAL_TOTALS_BY_SOURCE_SQL),
    (layers.bronze_layer, layers.BRONZE_LAYER_SQL),
    (layers.silver_layer, layers.SILVER_LAYER_SQL),
    (layers.gold_layer, layers.GOLD_LAYER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), duck(root), sql)
