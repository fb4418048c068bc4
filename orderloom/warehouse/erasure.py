"""Erase the personal data (PII) of long-inactive buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
)

from orderloom import defaults
from orderloom.filesystem import join_path
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.operators.keys import materialize_join_keys
from orderloom.operators.skew import lookup_join
from orderloom.plans.lookups import BUYER, CUSTOMER, ORDER, parse_display_number
from orderloom.plans.star import plan_tables
from orderloom.schemas import (
    DIM_CUSTOMER,
    FACT_ORDERS,
    FACT_REVIEWS,
    PURCHASED_AT,
    Table,
)
from orderloom.scratch import materialize, resolve_output_folder, short_lived_scratch
from orderloom.session import map_concurrently
from orderloom.sources.inputs import Source, open_inputs
from orderloom.sources.journal import Journal
from orderloom.sources.parquet_tables import (
    clear_table,
    read_table,
    read_validated_table,
    write_table,
)
from orderloom.sources.provenance import resolve_resumable_folder

_ERASURE_TABLES = (
    CUSTOMER.lookup_table,
    BUYER.lookup_table,
    DIM_CUSTOMER,
    FACT_ORDERS,
    FACT_REVIEWS,
)

_RECORD = CUSTOMER.display_column
_ORDER = ORDER.display_column
_PII_COLUMNS = (
    "original_customer_id",
    "original_customer_unique_id",
    "zip_code_prefix",
    "city",
)
_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")
_STAGED, _REPLACED = "staged", "replaced"


def erase_inactive_buyers(spark: SparkSession, folder: str, cutoff: str) -> None:
    """Anonymize buyers whose last purchase was before `cutoff` in the tables under `folder`.

    Original ids, zip prefixes, cities and review comments are erased. Fact and dimension rows keep
    their display ids and measures. All anonymized tables are staged before any is replaced, so the
    next run completes an interrupted one, and no copy of the old values remains.
    """
    journal = _open_erasure_journal(spark, folder)
    staging_path = join_path(folder, "_erasure_staging")

    def replace_tables(run_id: int) -> None:
        def replace_table(table: Table) -> None:
            write_table(read_table(spark, staging_path, table), folder, table)

        map_concurrently(spark, replace_table, _ERASURE_TABLES)
        journal.record(run_id, _REPLACED)

    if journal.steps(journal.last_run()) & {_STAGED, _REPLACED} == {_STAGED}:
        replace_tables(journal.last_run())
    stored_dfs = map_concurrently(
        spark, lambda table: read_validated_table(spark, folder, table), _ERASURE_TABLES
    )
    run_id = journal.start()
    with short_lived_scratch(spark):
        anonymized_dfs = _anonymize_tables(stored_dfs, cutoff)
        map_concurrently(
            spark,
            lambda t: write_table(anonymized_dfs[t], staging_path, t.without_layout()),
            anonymized_dfs,
        )
    journal.record(run_id, _STAGED)
    replace_tables(run_id)
    map_concurrently(
        spark, lambda table: clear_table(spark, staging_path, table), _ERASURE_TABLES
    )


def _open_erasure_journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, join_path(folder, "_erasures"))


def _with_erasure_flag(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add an `is_erased` column that is true when the row's display id is in `ids`.

    Display numbers are contiguous, so a bitmap packs 64 of them into one narrow row. This allows
    tens of millions of ids to be broadcast and avoids shuffling the wide rows.
    """
    display_number = parse_display_number(*ids.columns)
    word_index = shiftright(display_number, 6)
    bit_index = pmod(display_number, lit(64)).cast("int")
    bit_positions = ids.select(word_index.alias("word"), bit_index.alias("bit"))
    bitmap, _ = materialize_join_keys(
        bit_positions.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit)) bits"))
    )
    joined_df = lookup_join(rows.withColumn("word", word_index), bitmap, "word", "left")
    return joined_df.withColumn(
        "is_erased", getbit("bits", bit_index).eqNullSafe(1)
    ).drop("word", "bits")


def _anonymize_tables(
    stored_dfs: dict[Table, DataFrame], cutoff: str
) -> dict[Table, DataFrame]:
    """Return the anonymized tables. Buyers are identified by display ids, which are preserved."""
    customers = stored_dfs[DIM_CUSTOMER]
    orders = stored_dfs[FACT_ORDERS]
    buyer_key = coalesce(BUYER.display_column, _RECORD).alias("buyer")
    customer_buyers = customers.select(_RECORD, buyer_key)
    latest_by_customer = orders.groupBy(_RECORD).agg(
        F.max(PURCHASED_AT).alias(PURCHASED_AT)
    )
    latest_by_buyer = (
        customer_buyers.join(latest_by_customer, _RECORD)
        .groupBy("buyer")
        .agg(F.max(PURCHASED_AT).alias("at"))
    )
    inactive_buyers = materialize(
        latest_by_buyer.filter(col("at") < timestamp_ntz_literal(cutoff)).select(
            "buyer"
        )
    )
    customers_to_erase = materialize(
        lookup_join(customer_buyers, inactive_buyers, "buyer", "left_semi").select(
            _RECORD
        )
    )
    affected_orders = lookup_join(
        orders, customers_to_erase, _RECORD, "left_semi"
    ).select(_ORDER)

    def exclude_ids(table: Table, ids: DataFrame) -> DataFrame:
        return stored_dfs[table].join(ids.toDF("display_id"), "display_id", "left_anti")

    def nullify_columns(table: Table, keys: DataFrame, *columns: str) -> DataFrame:
        flagged_df = _with_erasure_flag(stored_dfs[table], keys)
        return flagged_df.withColumns(
            {c: when(~col("is_erased"), col(c)) for c in columns}
        )

    return {
        CUSTOMER.lookup_table: exclude_ids(CUSTOMER.lookup_table, customers_to_erase),
        BUYER.lookup_table: exclude_ids(BUYER.lookup_table, inactive_buyers),
        DIM_CUSTOMER: nullify_columns(DIM_CUSTOMER, customers_to_erase, *_PII_COLUMNS),
        FACT_ORDERS: nullify_columns(
            FACT_ORDERS, customers_to_erase, "original_customer_id"
        ),
        FACT_REVIEWS: nullify_columns(FACT_REVIEWS, affected_orders, *_COMMENT_COLUMNS),
    }


def buyer_erasure(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = defaults.ERASURE_CUTOFF,
) -> DataFrame:
    """Anonymize buyers whose last purchase was before `cutoff` and return all customer records.

    The tables are first built from the raw inputs, unless an earlier run has done so. A buyer
    comprises all records sharing a `customer_unique_id`. Buyers with no purchase timestamp are
    left unchanged.
    """
    folder = resolve_output_folder(spark, output)
    with short_lived_scratch(spark):
        inputs = open_inputs(spark, source)
        source_tables = (*CUSTOMER.sources, *ORDER.sources)
        resolve_resumable_folder(inputs, output, "buyer_erasure", *source_tables)
        if not _open_erasure_journal(spark, folder).last_run():
            table_dfs = plan_tables(inputs, _ERASURE_TABLES)
            map_concurrently(
                spark,
                lambda table: write_table(table_dfs[table], folder, table),
                table_dfs,
            )
    erase_inactive_buyers(spark, folder, cutoff)

    reviews_with_comments = read_table(spark, folder, FACT_REVIEWS).filter(
        concat_ws("", *_COMMENT_COLUMNS) != ""
    )
    customer_activity = (
        read_table(spark, folder, FACT_ORDERS)
        .join(reviews_with_comments.groupBy(_ORDER).count(), _ORDER, "left")
        .groupBy(_RECORD)
        .agg(count("*").alias("orders"), F.sum("count").alias("comments"))
    )
    return (
        read_table(spark, folder, DIM_CUSTOMER)
        .select(
            _RECORD,
            isnull("original_customer_id").alias("erased"),
            *_PII_COLUMNS,
            "state",
        )
        .join(customer_activity, _RECORD, "left")
        .fillna(0, ["orders", "comments"])
    )
