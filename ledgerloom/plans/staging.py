"""Cleaned inputs shared by the warehouse models: current line and header versions and code sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import gross_amount
from ledgerloom.functions.labels import INVALID, UNDEFINED
from ledgerloom.operators.lookup import add_sentinels
from ledgerloom.operators.versions import latest_of_copies, latest_version
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table

STATE_PROVINCE_DETAILS = (
    "struct<sales_territory: string, country_id: bigint, country_name: string, country_type: string, "
    "continent: string, region: string, subregion: string>"
)

GEO_COLUMNS = (
    "state_province_key",
    "state_province_name",
    "sales_territory",
    "country_key",
    "country_name",
    "country_type",
    "continent_name",
    "region_name",
    "subregion_name",
)


# Columns the sales analytics read from lines and headers; projecting them before the merge
# keeps long text (descriptions, notes) out of the scan and the shuffle.
LINE_MEASURE_COLUMNS = ("order_id", "stock_item_id", "package_type_id", "quantity", "unit_price")
HEADER_ATTRIBUTE_COLUMNS = ("customer_id", "salesperson_person_id", "backorder_order_id", "order_date", "is_undersupply_backordered")


def order_lines_latest(order_lines: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current state of the order lines: per order_line_id the version with the latest edit.

    Rows that agree on key and edit time are copies, so each column is merged on its own and
    Catalyst reads only the columns a consumer uses. ``columns`` narrows the input explicitly.
    """
    if columns:
        order_lines = order_lines.select("order_line_id", "last_edited_when", *columns)
    return latest_of_copies(order_lines, "order_line_id", "last_edited_when")


def sales_orders_latest(sales_orders: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One header per order_id: the version with the latest edit (redelivered copies collapse).

    Rows with the same order_id are copies, so each column is merged on its own and Catalyst
    reads only the columns a consumer uses. ``columns`` narrows the input explicitly.
    """
    if columns:
        sales_orders = sales_orders.select("order_id", "last_edited_when", *columns)
    return latest_of_copies(sales_orders, "order_id", "last_edited_when")


def upsert_sales_orders(delivered: DataFrame, out: str, current: DataFrame | None = None) -> DataFrame:
    """Merge delivered headers into the ``current`` header table by order_id and write it to the new folder ``out``.

    The row with the latest edit wins, so a late or repeated delivery changes nothing. Without a current
    table the delivery starts one. Returns the written table.
    """
    rows = delivered if current is None else current.unionByName(delivered)
    # a new delivery may hold other values with the same edit time, so whole rows are merged
    latest_version(rows, "order_id", "last_edited_when").write.mode("errorifexists").parquet(out)
    return delivered.sparkSession.read.parquet(out)


def load_order_lines_latest(spark: SparkSession, root: str) -> DataFrame:
    return order_lines_latest(read_table(spark, root, "order_lines"))


def load_sales_orders_latest(spark: SparkSession, root: str) -> DataFrame:
    return upsert_sales_orders(read_table(spark, root, "sales_orders"), work_folder(spark, "sales-orders"))


def counted_lines(lines: DataFrame, headers: DataFrame, require_customer: bool = False, require_date: bool = False) -> DataFrame:
    """Latest lines joined to their latest header, with ``gross`` = quantity x unit price.

    Only lines with a header are kept; optionally only those whose header has a customer or
    an order date. Only the columns the analytics need travel through the shuffle.
    """
    h = headers.select(
        "order_id",
        "customer_id",
        "salesperson_person_id",
        "order_date",
        "is_undersupply_backordered",
    )
    if require_customer:
        h = h.filter(F.col("customer_id").isNotNull())
    if require_date:
        h = h.filter(F.col("order_date").isNotNull())
    l = lines.select(
        "order_line_id",
        "order_id",
        "stock_item_id",
        "package_type_id",
        "quantity",
        gross_amount(F.col("quantity"), F.col("unit_price")).alias("gross"),
    )
    return l.join(h, "order_id", "inner")


def code_set(code_lists: DataFrame, name: str) -> DataFrame:
    """Rows of one code set (code_id, code_name, parent_code_id, code_date, details)."""
    return code_lists.filter(F.col("code_set") == F.lit(name)).drop("code_set")


def named_codes(code_lists: DataFrame, name: str, key: str, label: str, sentinels: bool = True) -> DataFrame:
    """A code set as a two-column dimension (key, name), with sentinel members by default."""
    df = code_set(code_lists, name).select(F.col("code_id").alias(key), F.col("code_name").alias(label))
    return add_sentinels(df, [key]) if sentinels else df


def state_provinces(code_lists: DataFrame) -> DataFrame:
    """State provinces with their country attributes parsed from the JSON details, plus sentinels.

    Key 0 carries 'Undefined' text and country key 0; key -1 'Invalid' text and country key -1.
    A missing or null attribute stays NULL.
    """
    d = F.from_json(F.col("details"), STATE_PROVINCE_DETAILS)
    df = code_set(code_lists, "state_province").select(
        F.col("code_id").alias("state_province_key"),
        F.col("code_name").alias("state_province_name"),
        d["sales_territory"].alias("sales_territory"),
        d["country_id"].alias("country_key"),
        d["country_name"].alias("country_name"),
        d["country_type"].alias("country_type"),
        d["continent"].alias("continent_name"),
        d["region"].alias("region_name"),
        d["subregion"].alias("subregion_name"),
    )
    return add_sentinels(df, ["state_province_key", "country_key"])


def holidays(code_lists: DataFrame) -> DataFrame:
    """Holiday rows (holiday_date, holiday_name)."""
    return code_set(code_lists, "holiday").select(
        F.col("code_date").alias("holiday_date"), F.col("code_name").alias("holiday_name")
    )


__all__ = [
    "GEO_COLUMNS",
    "INVALID",
    "UNDEFINED",
    "code_set",
    "counted_lines",
    "holidays",
    "load_order_lines_latest",
    "load_sales_orders_latest",
    "named_codes",
    "order_lines_latest",
    "sales_orders_latest",
    "state_provinces",
    "upsert_sales_orders",
]


# Reference SQL (DuckDB) for the current line and header versions; other reference queries
# start from these two CTEs, named l and h.
LATEST_LINES_AND_HEADERS_SQL = """
WITH l AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1
),
h AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1
)
"""

ORDER_LINES_LATEST_SQL = LATEST_LINES_AND_HEADERS_SQL + "SELECT * FROM l"

SALES_ORDERS_LATEST_SQL = LATEST_LINES_AND_HEADERS_SQL + "SELECT * FROM h"
