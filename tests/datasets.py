"""Builders for test input directories. All edge-case and corrupted values are synthetic."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom import schemas

ALL_INPUTS = (*schemas.EXPORTS, schemas.ORDER_UPDATES, schemas.CSV_ARCHIVE)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for table in ALL_INPUTS:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{input_dir}/{table.name}.parquet'"
        )
    if Path(input_dir, "documents.parquet").exists():
        connection.execute(
            f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'"
        )
    return connection


def create_raw_table(table: schemas.Input, rows: list[dict]) -> pa.Table:
    raw_schema = schemas.Schema(table.name, table.raw_ddl)
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in raw_schema.types.items()}
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def write_inputs(
    target_dir: Path, rows_by_table: dict[schemas.Input, list[dict]]
) -> str:
    """Write all inputs as Parquet. Omitted tables are empty and omitted columns are null."""
    target_dir.mkdir(exist_ok=True)
    for table in ALL_INPUTS:
        pq.write_table(
            create_raw_table(table, rows_by_table.get(table, [])),
            target_dir / f"{table.name}.parquet",
        )
    return str(target_dir)


_EDGE_CASE_NUMBERS = "['', ' 7 ', '+.5e1', '3.', '1e999', '1_0', '0x10', '٣', '4' || chr(10), '-0', '2.5', NULL]"
_EDGE_CASE_TIMESTAMPS = (
    "['2017-10-15 00:30:00', '2018-02-17 23:30:00', '2018-01-01', '2018-01-01T10:00:00', "
    "'2018-01-01 24:00:00', '1677-12-31 23:59:59', '2262-01-01 00:00:00', ' 2018-01-01 10:00:00', "
    "'2016-02-29 12:00:00', '', NULL]"
)
_EDGE_CASE_IDS = "['10', '2', 'Z', 'é', '～', '😀', ' 2', 'a,\"b', NULL]"
_EDGE_CASE_LOCATIONS = "['ALL', 'unknown', ' São  Tomé', 'sa' || chr(771) || 'o tome', ' ', 'a' || chr(10) || 'b']"
_HOT_ORDER = "(SELECT min(order_id) FROM raw_orders WHERE order_delivered_customer_date LIKE '2018-08-2%')"


def _inject_edge_cases(column: str, values: str) -> str:
    """Build a SQL expression that replaces about one value in 30 with an edge case."""
    replacement_expr = f"{values}[(1 + hash(n, '{column}', 1) % len({values}))::INT]"
    return f"if(hash(n || '{column}') % 30 = 0, {replacement_expr}, {column})"


def _inject_hot_key(column: str, hot_key: str, otherwise: str | None = None) -> str:
    """Build a SQL expression that assigns the hot key to about a third of the rows."""
    return f"if(hash(n || 'hot {column}') % 3 = 0, {hot_key}, {otherwise or column})"


def write_skewed(source_dir: str, target_dir: Path) -> str:
    """Copy the inputs, injecting hot keys, many duplicates of one row and edge-case values."""
    skewed_order_id = _inject_hot_key(
        "order_id", _HOT_ORDER, _inject_edge_cases("order_id", _EDGE_CASE_IDS)
    )
    column_overrides = {
        schemas.ORDERS: {
            "customer_id": _inject_hot_key(
                "customer_id", "(SELECT min(customer_id) FROM raw_customers)"
            )
        },
        schemas.ITEMS: {
            "order_id": skewed_order_id,
            "product_id": _inject_hot_key(
                "product_id",
                "(SELECT max(product_id) FROM raw_products)",
                _inject_edge_cases("product_id", _EDGE_CASE_IDS),
            ),
            "seller_id": _inject_hot_key(
                "seller_id",
                "'not a known seller'",
                _inject_edge_cases("seller_id", _EDGE_CASE_IDS),
            ),
        },
        schemas.PAYMENTS: {
            "order_id": _inject_hot_key(
                "order_id", "NULL", _inject_edge_cases("order_id", _EDGE_CASE_IDS)
            )
        },
        schemas.REVIEWS: {
            "order_id": skewed_order_id,
            "review_id": _inject_hot_key("review_id", "'same'"),
        },
        schemas.CUSTOMERS: {
            "customer_unique_id": _inject_hot_key("customer_unique_id", "'wholesaler'"),
            "customer_state": _inject_edge_cases(
                "customer_state", _EDGE_CASE_LOCATIONS
            ),
        },
        schemas.GEOLOCATION: {
            "geolocation_zip_code_prefix": _inject_hot_key(
                "geolocation_zip_code_prefix", "'01018'"
            ),
            "geolocation_city": _inject_edge_cases(
                "geolocation_city", _EDGE_CASE_LOCATIONS
            ),
        },
        schemas.ORDER_UPDATES: {
            "order_id": f"if(update_id % 3 = 0, {_HOT_ORDER}, order_id)"
        },
    }
    tables_with_duplicates = (
        schemas.ITEMS,
        schemas.PAYMENTS,
        schemas.REVIEWS,
        schemas.ORDER_UPDATES,
    )
    edge_cases_by_type = {
        "int": _EDGE_CASE_NUMBERS,
        "double": _EDGE_CASE_NUMBERS,
        "timestamp_ntz": _EDGE_CASE_TIMESTAMPS,
    }

    connection = connect(source_dir)
    for table in ALL_INPUTS:
        column_exprs = {
            column: (
                _inject_edge_cases(column, edge_cases_by_type[dtype])
                if dtype in edge_cases_by_type and column not in table.pretyped
                else column
            )
            for column, dtype in table.types.items()
        } | column_overrides.get(table, {})
        select_list = ", ".join(
            f"{expr} AS {column}" for column, expr in column_exprs.items()
        )
        # Messages with the same update_id must remain exact duplicates.
        row_key = (
            "update_id"
            if table == schemas.ORDER_UPDATES
            else "row_number() OVER (ORDER BY t)"
        )
        source_sql = f"SELECT *, {row_key} AS n FROM {table.name} t"
        if table in tables_with_duplicates:
            repeat_sql = f"(SELECT unnest(range(count(*) // 2)) FROM {table.name})"
            source_sql += f" UNION ALL SELECT first.* FROM ({source_sql}) first, {repeat_sql} WHERE n = 7"
        target_path = target_dir / f"{table.name}.parquet"
        connection.execute(
            f"COPY (SELECT {select_list} FROM ({source_sql})) TO '{target_path}'"
        )
    return str(target_dir)
