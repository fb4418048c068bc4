"""Schemas of all input and warehouse tables: columns, keys and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

MONTH = "purchase_year_month"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
CARRIER_HANDOVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"

# The label that reports show for a missing state, category, status or month.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Schema:
    """A named, flat schema defined by a Spark DDL string."""

    name: str
    ddl: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def columns_of(self, *types: str) -> list[str]:
        return [column for column, dtype in self.types.items() if dtype in types]


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in types.items())


@dataclass(frozen=True)
class Input(Schema):
    """The schema of a raw export.

    `ddl` gives the types after parsing; columns not listed in `pretyped` arrive as strings.
    `keyword` is the part of a CSV file's name that identifies the export.
    """

    keyword: str
    pretyped: tuple[str, ...] = ()

    @property
    def raw_ddl(self) -> str:
        return to_ddl(
            {c: t if c in self.pretyped else "string" for c, t in self.types.items()}
        )


_ORDER_COLUMNS = (
    f"order_id string, customer_id string, order_status string, {PURCHASED_AT} timestamp_ntz, "
    f"{APPROVED_AT} timestamp_ntz, {CARRIER_HANDOVER_AT} timestamp_ntz, "
    f"{DELIVERED_AT} timestamp_ntz, {ESTIMATED_AT} timestamp_ntz"
)

ORDERS = Input("raw_orders", _ORDER_COLUMNS, keyword="orders")
ITEMS = Input(
    "raw_order_items",
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price double, freight_value double",
    keyword="order_items",
)
PAYMENTS = Input(
    "raw_order_payments",
    "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value double",
    keyword="order_payments",
)
REVIEWS = Input(
    "raw_order_reviews",
    "review_id string, order_id string, review_score int, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp_ntz, "
    "review_answer_timestamp timestamp_ntz",
    keyword="order_reviews",
)
CUSTOMERS = Input(
    "raw_customers",
    "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
    "customer_city string, customer_state string",
    keyword="customers",
)
# The misspelling "lenght" in two column names comes from the source export.
PRODUCTS = Input(
    "raw_products",
    "product_id string, product_category_name string, product_name_lenght double, "
    "product_description_lenght double, product_photos_qty double, product_weight_g double, "
    "product_length_cm double, product_height_cm double, product_width_cm double",
    keyword="products",
)
SELLERS = Input(
    "raw_sellers",
    "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    keyword="sellers",
)
GEOLOCATION = Input(
    "raw_geolocation",
    "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string",
    keyword="geolocation",
)
TRANSLATION = Input(
    "raw_category_translation",
    "product_category_name string, product_category_name_english string",
    keyword="product_category_name_translation",
)
ORDER_UPDATES = Input(
    "raw_order_updates",
    f"update_id bigint, {_ORDER_COLUMNS}, changed_at timestamp_ntz, received_at timestamp_ntz",
    keyword="order_updates",
    pretyped=("update_id", "changed_at", "received_at"),
)
CSV_ARCHIVE = Input(
    "raw_csv_files", "file_path string, file_text string", keyword="csv_files"
)

# The nine exports required for a full build.
EXPORTS = (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
)


@dataclass(frozen=True)
class ForeignKey:
    """A reference to `parent` through a column with the same name as its primary key.

    `reason` labels the rows that violate the constraint.
    """

    parent: Table
    reason: str


@dataclass(frozen=True)
class Table(Schema):
    """The schema, keys and storage layout of a persisted table.

    `partition_by` and `sort_by` enable partition pruning and data skipping in place of database
    indexes; a sort term is a SQL expression and may end in " desc". `generated_key` marks a
    surrogate primary key: the row number in that order, assigned at load time. `indexes` lists the
    columns to index in a relational database. `in_ranges` means the rows to be written are already
    range-partitioned by the sort key, so sorting them needs no shuffle.
    """

    primary_key: str | None = None
    generated_key: bool = False
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    indexes: tuple[str, ...] = ()
    in_ranges: bool = field(default=False, compare=False)

    def from_ranges(self) -> Table:
        return replace(self, in_ranges=True)

    def without_layout(self) -> Table:
        return replace(self, partition_by=(), sort_by=())

    def without_generated_key(self) -> Table:
        if not self.generated_key:
            return self
        non_key_types = {c: t for c, t in self.types.items() if c != self.primary_key}
        return replace(
            self, ddl=to_ddl(non_key_types), primary_key=None, generated_key=False
        )


DIM_CUSTOMER = Table(
    "dim_customer",
    "customer_display_id string, customer_unique_display_id string, zip_code_prefix int, "
    "city string, state string, original_customer_id string, original_customer_unique_id string",
    primary_key="customer_display_id",
)
DIM_PRODUCT = Table(
    "dim_product",
    "product_display_id string, product_category_name string, "
    "product_category_name_english string, product_name_length double, "
    "product_description_length double, product_photos_qty double, product_weight_g double, "
    "product_length_cm double, product_height_cm double, product_width_cm double, "
    "original_product_id string",
    primary_key="product_display_id",
)
DIM_SELLER = Table(
    "dim_seller",
    "seller_display_id string, zip_code_prefix int, city string, state string, "
    "original_seller_id string",
    primary_key="seller_display_id",
)
DIM_GEOLOCATION = Table(
    "dim_geolocation",
    "zip_code_prefix int, city string, state string, avg_lat double, avg_lng double",
)
DIM_DATE = Table(
    "dim_date",
    "date date, date_key int, year int, quarter string, month int, month_name string, "
    "year_month string, day int, day_name string, week_of_year int, is_weekend boolean",
    primary_key="date",
)
FACT_ORDERS = Table(
    "fact_orders",
    "order_display_id string, customer_display_id string, order_status string, "
    f"{PURCHASED_AT} timestamp_ntz, {APPROVED_AT} timestamp_ntz, {CARRIER_HANDOVER_AT} timestamp_ntz, "
    f"{DELIVERED_AT} timestamp_ntz, {ESTIMATED_AT} timestamp_ntz, original_order_id string, "
    f"original_customer_id string, purchase_date date, {MONTH} string, delivery_days double, "
    "late_delivery_days double, is_late_delivery int",
    primary_key="order_display_id",
    foreign_keys=(ForeignKey(DIM_CUSTOMER, "unknown_customer"),),
    partition_by=(MONTH,),
    sort_by=("purchase_date", "order_display_id"),
    indexes=(MONTH, "purchase_date"),
)
ORDER_FOREIGN_KEY = ForeignKey(FACT_ORDERS, "unknown_order")
FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    "order_display_id string, order_item_id int, product_display_id string, "
    "seller_display_id string, shipping_limit_date timestamp_ntz, price double, "
    "freight_value double, original_order_id string, original_product_id string, "
    "original_seller_id string, item_revenue double",
    foreign_keys=(
        ORDER_FOREIGN_KEY,
        ForeignKey(DIM_PRODUCT, "unknown_product"),
        ForeignKey(DIM_SELLER, "unknown_seller"),
    ),
    sort_by=("order_display_id",),
    indexes=("order_display_id",),
)
FACT_PAYMENTS = Table(
    "fact_payments",
    "order_display_id string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value double, original_order_id string",
    foreign_keys=(ORDER_FOREIGN_KEY,),
    sort_by=("order_display_id",),
    indexes=("order_display_id",),
)
FACT_REVIEWS = Table(
    "fact_reviews",
    "review_row_id bigint, review_display_id string, order_display_id string, review_score int, "
    "review_comment_title string, review_comment_message string, "
    "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz, "
    "original_review_id string, original_order_id string",
    primary_key="review_row_id",
    generated_key=True,
    foreign_keys=(ORDER_FOREIGN_KEY,),
    # Spark collects a sample of the sort keys on the driver, so hash the free-text columns.
    sort_by=(
        "order_display_id",
        "review_display_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
        "md5(review_comment_title)",
        "md5(review_comment_message)",
    ),
    indexes=("order_display_id",),
)
MONTHLY_KPIS = Table(
    "monthly_kpis",
    f"{MONTH} string, revenue double, orders bigint, unique_customers bigint, "
    "late_deliveries bigint, delivered_orders bigint, avg_delivery_days double, "
    "late_delivery_pct double",
    primary_key=MONTH,
    sort_by=(MONTH,),
)
TOP_SELLERS_MONTHLY = Table(
    "top_sellers_monthly",
    f"{MONTH} string, seller_display_id string, revenue double, orders bigint, units_sold bigint",
    partition_by=(MONTH,),
    sort_by=("revenue desc", "seller_display_id"),
    indexes=(MONTH,),
)
TOP_PRODUCTS_MONTHLY = Table(
    "top_products_monthly",
    f"{MONTH} string, product_display_id string, product_category_name_english string, "
    "revenue double, orders bigint, units_sold bigint",
    partition_by=(MONTH,),
    sort_by=("revenue desc", "product_display_id"),
    indexes=(MONTH,),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_GEOLOCATION, DIM_DATE)
FACTS = (FACT_ORDERS, FACT_ORDER_ITEMS, FACT_PAYMENTS, FACT_REVIEWS)
MONTHLY_TABLES = (MONTHLY_KPIS, TOP_SELLERS_MONTHLY, TOP_PRODUCTS_MONTHLY)

# Load order: every table comes after the tables it references.
WAREHOUSE_TABLES = (*DIMENSIONS, *FACTS, *MONTHLY_TABLES)
LINKED_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, *FACTS)
