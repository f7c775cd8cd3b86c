"""Declared schemas of the raw inputs.

Readers apply these instead of inferring, so a drifted file fails loudly at the scan and the
Parquet reader prunes columns against a known layout.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("order_line_id", LongType()),
    ("order_id", LongType()),
    ("stock_item_id", LongType()),
    ("package_type_id", LongType()),
    ("description", StringType()),
    ("quantity", LongType()),
    ("unit_price", MONEY),
    ("tax_rate", RATE),
    ("picking_completed_when", TimestampType()),
    ("last_edited_when", TimestampType()),
)

SALES_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("salesperson_person_id", LongType()),
    ("picked_by_person_id", LongType()),
    ("contact_person_id", LongType()),
    ("backorder_order_id", LongType()),
    ("order_date", DateType()),
    ("expected_delivery_date", DateType()),
    ("customer_purchase_order_number", StringType()),
    ("is_undersupply_backordered", BooleanType()),
    ("picking_completed_when", TimestampType()),
    ("last_edited_when", TimestampType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("bill_to_customer_id", LongType()),
    ("customer_category_id", LongType()),
    ("buying_group_id", LongType()),
    ("primary_contact_person_id", LongType()),
    ("alternate_contact_person_id", LongType()),
    ("delivery_method_id", LongType()),
    ("delivery_city_id", LongType()),
    ("is_statement_sent", BooleanType()),
    ("is_on_credit_hold", BooleanType()),
    ("payment_days", LongType()),
    ("credit_limit", MONEY),
    ("standard_discount_percentage", RATE),
    ("account_opened_date", DateType()),
)

MEMBERSHIPS = _schema(
    ("customer_id", LongType()),
    ("membership", StringType()),
    ("begin_effective_date", DateType()),
    ("end_effective_date", DateType()),
)

PEOPLE = _schema(
    ("person_id", LongType()),
    ("full_name", StringType()),
    ("preferred_name", StringType()),
    ("is_permitted_to_logon", BooleanType()),
    ("is_system_user", BooleanType()),
    ("is_employee", BooleanType()),
    ("is_salesperson", BooleanType()),
)

STOCK_ITEMS = _schema(
    ("stock_item_id", LongType()),
    ("stock_item_name", StringType()),
    ("brand", StringType()),
    ("size", StringType()),
    ("tags", StringType()),
    ("supplier_id", LongType()),
    ("color_id", LongType()),
    ("unit_package_id", LongType()),
    ("outer_package_id", LongType()),
    ("is_chiller_stock", BooleanType()),
    ("lead_time_days", LongType()),
    ("quantity_per_outer", LongType()),
    ("typical_weight_per_unit", RATE),
    ("recommended_retail_price", MONEY),
    ("unit_price", MONEY),
    ("tax_rate", RATE),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("supplier_category_id", LongType()),
    ("primary_contact_person_id", LongType()),
    ("alternate_contact_person_id", LongType()),
    ("delivery_method_id", LongType()),
    ("delivery_city_id", LongType()),
    ("payment_days", LongType()),
)

PRODUCT_CATEGORIES = _schema(
    ("product_id", LongType()),
    ("category_id", LongType()),
)

CATEGORIES = _schema(
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("parent_category_id", LongType()),
    ("category_level", LongType()),
)

CODE_LISTS = _schema(
    ("code_set", StringType()),
    ("code_id", LongType()),
    ("code_name", StringType()),
    ("parent_code_id", LongType()),
    ("code_date", DateType()),
    ("details", StringType()),
)

SOURCE_FILES = _schema(
    ("path", StringType()),
    ("snapshot", StringType()),
    ("modified_at", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

TOOL_OUTPUTS = _schema(
    ("path", StringType()),
    ("tool", StringType()),
    ("payload", StringType()),
    ("received_at", TimestampType()),
)

RAW_TABLES: dict[str, StructType] = {
    "order_lines": ORDER_LINES,
    "sales_orders": SALES_ORDERS,
    "customers": CUSTOMERS,
    "memberships": MEMBERSHIPS,
    "people": PEOPLE,
    "stock_items": STOCK_ITEMS,
    "suppliers": SUPPLIERS,
    "product_categories": PRODUCT_CATEGORIES,
    "categories": CATEGORIES,
    "code_lists": CODE_LISTS,
    "source_files": SOURCE_FILES,
    "tool_outputs": TOOL_OUTPUTS,
    "recheck_outputs": TOOL_OUTPUTS,
}

WAREHOUSE_TABLES = (
    "order_lines",
    "sales_orders",
    "customers",
    "memberships",
    "people",
    "stock_items",
    "suppliers",
    "product_categories",
    "categories",
    "code_lists",
)

CORPUS_TABLES = ("source_files", "tool_outputs")
