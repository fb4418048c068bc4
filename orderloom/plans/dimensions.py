"""The five dimension tables. Columns not declared in a table's schema are dropped on write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from orderloom import schemas
from orderloom.functions.dates import calendar_attributes
from orderloom.functions.measures import coalesce_unknown
from orderloom.operators.calendar import build_date_range
from orderloom.operators.frames import union_all
from orderloom.plans.links import ZIP, translated_products
from orderloom.plans.lookups import (
    BUYER,
    CUSTOMER,
    PRODUCT,
    SELLER,
    Lookups,
    with_display_ids,
)
from orderloom.sources.inputs import Inputs

_ADDRESS_COLUMNS = (ZIP, "city", "state")


def _strip_address_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {f"{prefix}_{column}": column for column in _ADDRESS_COLUMNS}
    )


def customer_dimension(inputs: Inputs, lookups: Lookups) -> DataFrame:
    customers = _strip_address_prefix(inputs.customers, "customer")
    return with_display_ids(customers, lookups, BUYER, CUSTOMER)


def seller_dimension(inputs: Inputs, lookups: Lookups) -> DataFrame:
    return with_display_ids(
        _strip_address_prefix(inputs.sellers, "seller"), lookups, SELLER
    )


def product_dimension(inputs: Inputs, lookups: Lookups) -> DataFrame:
    spelling_fixes = {
        column: column.replace("lenght", "length")
        for column in schemas.PRODUCTS.columns
    }
    products = (
        translated_products(inputs)
        .withColumn("product_category_name_english", coalesce_unknown("category"))
        .withColumnsRenamed(spelling_fixes)
    )
    return with_display_ids(products, lookups, PRODUCT)


def geolocation_dimension(inputs: Inputs) -> DataFrame:
    """Average coordinates by zip and unnormalised city and state; a zip can have several rows."""
    return (
        _strip_address_prefix(inputs.geolocation, "geolocation")
        .dropna(subset=_ADDRESS_COLUMNS)
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(
            avg("geolocation_lat").alias("avg_lat"),
            avg("geolocation_lng").alias("avg_lng"),
        )
    )


def build_date_spine(inputs: Inputs) -> DataFrame:
    """Return each `date` from the earliest to the latest timestamp in orders, items and reviews."""

    def get_timestamp_bounds(table: schemas.Input) -> DataFrame:
        timestamps_expr = (
            f"array({', '.join(table.columns_of('timestamp_ntz'))}) AS times"
        )
        return (
            inputs.typed(table)
            .selectExpr(timestamps_expr)
            .selectExpr("array_min(times) AS earliest", "array_max(times) AS latest")
        )

    bounds = union_all(
        map(get_timestamp_bounds, (schemas.ORDERS, schemas.ITEMS, schemas.REVIEWS))
    )
    return build_date_range(bounds, "earliest", "latest")


def date_dimension(inputs: Inputs) -> DataFrame:
    return build_date_spine(inputs).withColumns(calendar_attributes("date"))
