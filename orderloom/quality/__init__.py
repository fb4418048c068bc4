"""Data quality checks for validating raw inputs before use."""

from orderloom.quality.coercion import coerce_numeric, coerce_timestamp
from orderloom.quality.exports import csv_keyword_scan, raw_file_check
from orderloom.quality.integrity import (
    foreign_key_check,
    order_consistency_check,
    primary_key_check,
    repeated_rows_check,
)

__all__ = [
    "coerce_numeric",
    "coerce_timestamp",
    "csv_keyword_scan",
    "foreign_key_check",
    "order_consistency_check",
    "primary_key_check",
    "raw_file_check",
    "repeated_rows_check",
]
