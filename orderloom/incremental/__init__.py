"""Incremental jobs that apply changes to stored tables without a full rebuild."""

from orderloom.incremental.history import (
    customer_address_history,
    order_status_history,
    price_history,
)
from orderloom.incremental.ids import stable_id_extension
from orderloom.incremental.kpis import incremental_monthly_kpis, kpi_restatements
from orderloom.incremental.late_orders import quarantine_replay
from orderloom.incremental.live_warehouse import warehouse_update
from orderloom.incremental.order_store import order_upsert

__all__ = [
    "customer_address_history",
    "incremental_monthly_kpis",
    "kpi_restatements",
    "order_status_history",
    "order_upsert",
    "price_history",
    "quarantine_replay",
    "stable_id_extension",
    "warehouse_update",
]
