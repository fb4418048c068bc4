"""Structured Streaming jobs.

Each job class consumes any `Feed` of incoming files and resumes after a restart without losing or
duplicating rows. Each `stream_*` function replays a raw table through one of these jobs.
"""

from orderloom.streaming.items import stream_item_ingest, stream_seller_leaderboard
from orderloom.streaming.order_changes import stream_order_upsert, stream_status_counts
from orderloom.streaming.payments import stream_monthly_revenue
from orderloom.streaming.review_matches import stream_delivery_review_match

__all__ = [
    "stream_delivery_review_match",
    "stream_item_ingest",
    "stream_monthly_revenue",
    "stream_order_upsert",
    "stream_seller_leaderboard",
    "stream_status_counts",
]
