"""ledgerflow: budget-ledger ETL on Spark.

Revenue and expense ledgers arrive as CSV exports with legacy encodings and
locale-formatted amounts.  ledgerflow refines them through bronze, silver and
gold tables with exact decimal arithmetic, totals and compares them by funding
source, keeps verified snapshots and publishes the results, all as Spark
DataFrame plans that run the same on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
