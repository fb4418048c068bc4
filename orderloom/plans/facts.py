"""The four fact tables. Each keeps every input row, including duplicates and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.plans.lookups import (
    CUSTOMER,
    ORDER,
    PRODUCT,
    REVIEW,
    SELLER,
    Lookups,
    with_display_ids,
)
from orderloom.sources.inputs import Inputs


def order_facts(inputs: Inputs, lookups: Lookups) -> DataFrame:
    return with_display_ids(inputs.orders, lookups, CUSTOMER, ORDER)


def item_facts(inputs: Inputs, lookups: Lookups) -> DataFrame:
    return with_display_ids(inputs.items, lookups, SELLER, PRODUCT, ORDER)


def payment_facts(inputs: Inputs, lookups: Lookups) -> DataFrame:
    return with_display_ids(inputs.payments, lookups, ORDER)


def review_facts(inputs: Inputs, lookups: Lookups) -> DataFrame:
    return with_display_ids(inputs.reviews, lookups, REVIEW, ORDER)
