"""Management reports and dashboard datasets."""

from orderloom.reports.management import (
    monthly_report,
    report_backfill,
    reporting_periods,
    top_products,
    top_sellers,
    trailing_kpis,
    warehouse_report,
)

__all__ = [
    "monthly_report",
    "report_backfill",
    "reporting_periods",
    "top_products",
    "top_sellers",
    "trailing_kpis",
    "warehouse_report",
]
