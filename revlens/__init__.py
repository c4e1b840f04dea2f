"""revlens: revenue analytics on Spark.

Loads revenue exports (CSV text, spreadsheet workbooks or any Spark table), cleans
headers and dates, and computes summaries, top products, gap-free monthly trends,
growth, segment breakdowns, chart datasets and a JSON report as lazy DataFrame
operations.
"""

from revlens.operators.roles import RevenueRoles, TRANSACTION_ROLES

__all__ = ["RevenueRoles", "TRANSACTION_ROLES"]
