"""Order-line facts and the customer analytics built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerloom.functions.amounts import gross_amount, net_amount, tax_amount
from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.functions.labels import INVALID, UNDERSUPPLY_BACKORDERED, fill_key, fill_text, label_boolean, segment_exclusive, segment_inclusive
from ledgerloom.operators.ranking import with_percent_ranks
from ledgerloom.operators.sizing import broadcast_if_small
from ledgerloom.plans.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    customer_versions,
    dim_category,
    dim_date,
    indicator_key,
)
from ledgerloom.plans import dimensions as D
from ledgerloom.plans.dimensions import CUSTOMER_VERSIONS_SQL
from ledgerloom.plans.staging import LATEST_LINES_AND_HEADERS_SQL, order_lines_latest, sales_orders_latest
from ledgerloom.session import cut_lineage
from ledgerloom.sources.tables import read_table

REPORT_MONTH = dt.date(2016, 4, 1)

FACT_COLUMNS = (
    "sales_order_line_key",
    "sales_order_key",
    "sales_order_line_indicator_key",
    "product_key",
    "backorder_order_key",
    "customer_key",
    "picked_by_person_key",
    "salesperson_person_key",
    "contact_person_key",
    "customer_purchase_order_number",
    "description",
    "quantity",
    "unit_price",
    "tax_rate",
    "gross_amount",
    "tax_amount",
    "net_amount",
    "order_date",
    "expected_delivery_date",
    "picking_completed_when",
    "order_picking_completed_when",
)

POINT_IN_TIME_COLUMNS = (
    "sales_order_line_key",
    "sales_order_key",
    "customer_key",
    "product_key",
    "gross_amount",
    "tax_amount",
    "net_amount",
    "order_date",
)


def with_picking_date(rows: DataFrame) -> DataFrame:
    """Lines or headers with the UTC date in ``picking_completed_when``, all that the fact keeps of that time.

    Before versions are merged, this keeps the longer times out of the shuffle.
    """
    picked = "picking_completed_when"
    return rows if rows.schema[picked].dataType == DateType() else rows.withColumn(picked, utc_date(F.col(picked)))


def _lines_with_headers(lines: DataFrame, headers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Latest lines with their own columns in ``carry``, left-joined to their latest header.

    ``headers`` may already carry a ``customer_key`` column (one or more rows per order); it
    then travels with the header to every line of the order.
    """
    l = with_picking_date(lines).select(
        F.col("order_line_id").alias("sales_order_line_key"),
        F.col("order_id").alias("_l_order_id"),
        fill_key(F.col("order_id")).alias("sales_order_key"),
        fill_key(F.col("stock_item_id")).alias("product_key"),
        fill_key(F.col("package_type_id")).alias("package_type_key"),
        fill_text(F.col("description")).alias("description"),
        "quantity",
        "unit_price",
        "tax_rate",
        "picking_completed_when",
        *carry,
    )
    h = with_picking_date(headers).select(
        F.col("order_id").alias("_h_order_id"),
        "customer_id",
        label_boolean(F.col("is_undersupply_backordered"), UNDERSUPPLY_BACKORDERED).alias("_h_backorder_label"),
        F.col("backorder_order_id").alias("_h_backorder"),
        F.col("picked_by_person_id").alias("_h_picked_by"),
        F.col("salesperson_person_id").alias("_h_salesperson"),
        F.col("contact_person_id").alias("_h_contact"),
        F.col("customer_purchase_order_number").alias("_h_po"),
        "order_date",
        "expected_delivery_date",
        F.col("picking_completed_when").alias("order_picking_completed_when"),
        *(["customer_key"] if "customer_key" in headers.columns else []),
    )
    # the id as it came: lines without one match no header, least of all an order 0
    return l.join(h, F.col("_l_order_id") == F.col("_h_order_id"), "left")


def _fact_select(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The fact's columns. The amounts are computed here, behind the join, whose shuffle they would widen."""
    q, p, r = F.col("quantity"), F.col("unit_price"), F.col("tax_rate")
    minus_one = F.lit(-1).cast("bigint")
    has_header = F.col("_h_order_id").isNotNull()
    label = F.when(has_header, F.col("_h_backorder_label")).otherwise(F.lit(INVALID))
    return df.select(
        "sales_order_line_key",
        "sales_order_key",
        indicator_key(label, F.col("package_type_key")).alias("sales_order_line_indicator_key"),
        "product_key",
        F.coalesce(F.col("_h_backorder"), minus_one).alias("backorder_order_key"),
        F.coalesce(F.col("customer_key"), minus_one).alias("customer_key"),
        F.coalesce(F.col("_h_picked_by"), minus_one).alias("picked_by_person_key"),
        F.coalesce(F.col("_h_salesperson"), minus_one).alias("salesperson_person_key"),
        F.coalesce(F.col("_h_contact"), minus_one).alias("contact_person_key"),
        F.coalesce(F.col("_h_po"), F.lit(INVALID)).alias("customer_purchase_order_number"),
        "description",
        "quantity",
        "unit_price",
        "tax_rate",
        gross_amount(q, p).alias("gross_amount"),
        tax_amount(q, p, r).alias("tax_amount"),
        net_amount(q, p, r).alias("net_amount"),
        "order_date",
        "expected_delivery_date",
        "picking_completed_when",
        "order_picking_completed_when",
        *carry,
    )


def fact_sales_order_line(lines_latest: DataFrame, headers_latest: DataFrame, versions: DataFrame) -> DataFrame:
    """Order-line fact as written: a line repeats once per version of its header's customer.

    ``versions`` is any frame with (customer_id, customer_key), for example ``customer_versions``.
    The versions meet the headers first (far fewer rows than lines), so a customer with a large
    share of all orders is skewed only in that smaller join; lines then join their header by
    order id, which has no hot value.
    """
    v = versions.select(F.col("customer_id").alias("_v_customer_id"), "customer_key")
    h = headers_latest.join(v, F.col("customer_id") == F.col("_v_customer_id"), "left").drop("_v_customer_id")
    return _fact_select(_lines_with_headers(lines_latest, h))


def fact_by_month(lines_latest: DataFrame, headers_latest: DataFrame, versions: DataFrame) -> DataFrame:
    """``fact_sales_order_line`` with its ``order_month``, dealt out by month for a partitioned write.

    Lines are dealt out before they repeat for every version of their customer and get their
    amounts, so that the shuffle carries each line once.
    """
    v = versions.filter(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_v_customer_id"))
    v = v.agg(F.collect_list(F.struct("customer_key")).alias("customer_key"))
    h = headers_latest.join(v, F.col("customer_id") == F.col("_v_customer_id"), "left").drop("_v_customer_id")
    # the key is filled behind the join, so that lines bring their order id once
    rows = _lines_with_headers(lines_latest, h).withColumn("sales_order_key", fill_key(F.col("_l_order_id")))
    rows = rows.withColumn("order_month", F.trunc("order_date", "month")).hint("rebalance", "order_month")
    repeated = rows.withColumn("_version", F.explode_outer("customer_key")).withColumn("customer_key", F.col("_version.customer_key"))
    return _fact_select(repeated, ["order_month"])


def order_customer_versions(headers_latest: DataFrame, versions: DataFrame) -> DataFrame:
    """(order_id, customer_key): the version of the order's customer valid on its order date.

    A version matches when begin <= order date <= end (a NULL bound is open); among several,
    the latest begin wins (then the larger key). Orders without a customer, a date or a match
    get no row. All lines of an order share its customer and date, so this is decided once
    per order, and the pick is keyed by order: a customer with a large share of all orders is
    spread over every task, and AQE is free to split that customer's side of the join.
    """
    v = versions.select(
        F.col("customer_id").alias("_v_customer_id"),
        "customer_key",
        F.col("begin_effective_date").alias("_v_begin"),
        F.col("end_effective_date").alias("_v_end"),
    )
    od = F.col("order_date")
    cond = (
        (F.col("customer_id") == F.col("_v_customer_id"))
        & (F.col("_v_begin").isNull() | (F.col("_v_begin") <= od))
        & (F.col("_v_end").isNull() | (od <= F.col("_v_end")))
    )
    narrow = headers_latest.select("order_id", "customer_id", "order_date").filter(F.col("customer_id").isNotNull() & od.isNotNull())
    best = narrow.join(v, cond, "inner").groupBy("order_id").agg(F.max(F.struct("_v_begin", "customer_key")).alias("_best"))
    return best.select("order_id", F.col("_best.customer_key").alias("customer_key"))


def point_in_time_headers(headers_latest: DataFrame, versions: DataFrame) -> DataFrame:
    """Headers with the ``customer_key`` valid on their order date, NULL where there is none."""
    return headers_latest.join(order_customer_versions(headers_latest, versions), "order_id", "left")


def point_in_time_fact(lines_latest: DataFrame, headers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The fact of ``fact_sales_order_line_point_in_time`` from ``point_in_time_headers``, and the lines' columns in ``carry``."""
    return _fact_select(_lines_with_headers(lines_latest, headers, carry), carry)


def fact_sales_order_line_point_in_time(lines_latest: DataFrame, headers_latest: DataFrame, versions: DataFrame) -> DataFrame:
    """Order-line fact with the customer version valid on the order date: one row per line.

    The version is chosen once per order (``order_customer_versions``) and joined to the
    headers, so lines join exactly one header row each. Lines with no match, no header or no
    order date get customer key -1.
    """
    return point_in_time_fact(lines_latest, point_in_time_headers(headers_latest, versions))


def load_fact_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines = order_lines_latest(read_table(spark, root, "order_lines"))
    headers = sales_orders_latest(read_table(spark, root, "sales_orders"))
    versions = customer_versions(read_table(spark, root, "customers"), read_table(spark, root, "memberships"))
    return lines, headers, versions


def load_fact_sales_order_line(spark: SparkSession, root: str) -> DataFrame:
    return fact_sales_order_line(*load_fact_inputs(spark, root))


def load_fact_sales_order_line_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    return fact_sales_order_line_point_in_time(*load_fact_inputs(spark, root)).select(*POINT_IN_TIME_COLUMNS)


# --- customer attributes ------------------------------------------------------------------


def _order_grain(fact: DataFrame, report_month: dt.date) -> DataFrame:
    """Fact rows pre-aggregated to (customer_key, sales_order_key): all lines of an order share
    its order date, so order-level sums make every later distinct count a plain count."""
    in_month = month_start(F.col("order_date")) == F.lit(report_month)
    return fact.groupBy("customer_key", "sales_order_key").agg(
        F.min(month_start(F.col("order_date"))).alias("_month"),
        F.sum("gross_amount").alias("_gross"),
        F.sum(F.when(in_month, F.col("gross_amount")).otherwise(F.lit(0))).alias("_lm_gross"),
        F.sum(F.when(in_month, F.col("quantity")).otherwise(F.lit(0))).alias("_lm_qty"),
        F.max(F.when(in_month, F.lit(1))).alias("_lm_order"),
    )


def customer_activity(fact: DataFrame) -> DataFrame:
    """Per customer key: first and last order month (the span of dim_customer_attribute)."""
    m = month_start(F.col("order_date"))
    return fact.groupBy("customer_key").agg(F.min(m).alias("start_month"), F.max(m).alias("end_month"))


def dim_customer_attribute(fact: DataFrame, report_month: dt.date = REPORT_MONTH) -> DataFrame:
    """Per customer key: active months, lifetime and report-month totals and two segments.

    Segments come from global percent ranks (scalable form, see ``operators.ranking``):
    High if 0.8 < p < 1, Low if p <= 0.5, else Medium. Runs one job that writes the
    per-customer totals to the checkpoint folder, so the fact is computed once.
    """
    orders = _order_grain(fact, report_month)
    agg = orders.groupBy("customer_key").agg(
        F.min("_month").alias("start_month"),
        F.max("_month").alias("end_month"),
        F.sum("_gross").cast("decimal(38,2)").alias("lifetime_monetary_amount"),
        F.count(F.lit(1)).alias("lifetime_sales_order_quantity"),
        F.sum("_lm_gross").cast("decimal(38,2)").alias("lastmonth_monetary_amount"),
        F.count("_lm_order").alias("lastmonth_sales_order_quantity"),
        F.sum("_lm_qty").cast("bigint").alias("lastmonth_item_quantity"),
    )
    # One row per customer key, read several times by the ranking: materialise it once so the
    # fact is computed once.
    agg = cut_lineage(agg)
    ranked = with_percent_ranks(
        agg, {"lifetime_monetary_amount": "_p_lifetime", "lastmonth_monetary_amount": "_p_lastmonth"}, key=["customer_key"]
    )
    return ranked.select(
        "customer_key",
        "start_month",
        "end_month",
        "lifetime_monetary_amount",
        "lifetime_sales_order_quantity",
        segment_exclusive(F.col("_p_lifetime")).alias("lifetime_monetary_segment"),
        "lastmonth_monetary_amount",
        "lastmonth_sales_order_quantity",
        "lastmonth_item_quantity",
        segment_exclusive(F.col("_p_lastmonth")).alias("lastmonth_monetary_segment"),
    )


def load_dim_customer_attribute(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer_attribute(load_fact_sales_order_line(spark, root))


# --- monthly snapshot ---------------------------------------------------------------------


def calendar_months(calendar: DataFrame) -> DataFrame:
    """Distinct first days of the months covered by a daily calendar."""
    return calendar.select(month_start(F.col("date")).alias("year_month")).distinct()


def expand_months(spans: DataFrame, key: str, start: str, end: str, months: DataFrame) -> DataFrame:
    """(key, year_month) for every month from ``start`` to ``end`` (both included) that the
    calendar ``months`` contains. Spans with a NULL bound or start after end give no rows.

    A range join written as a generated sequence, so no row is compared with every month.
    """
    valid = spans.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    grid = valid.select(key, F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 month"))).alias("year_month"))
    # The calendar's months are bounded by its date range (a few hundred rows).
    return grid.join(F.broadcast(months), "year_month", "left_semi")


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per (customer_key, month): gross sales, distinct orders and item quantity."""
    orders = fact.groupBy("customer_key", "sales_order_key").agg(
        F.min(month_start(F.col("order_date"))).alias("year_month"),
        F.sum("gross_amount").alias("_gross"),
        F.sum("quantity").alias("_qty"),
    )
    return orders.groupBy("customer_key", "year_month").agg(
        F.sum("_gross").cast("decimal(38,2)").alias("sales_amount"),
        F.count(F.lit(1)).alias("sales_order_quantity"),
        F.sum("_qty").cast("bigint").alias("item_quantity"),
    )


def fact_customer_snapshot_by_month(fact: DataFrame, calendar: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Gap-free monthly snapshot per customer key from its first to its last order month.

    Idle months keep NULL measures. Lifetime sums, last month's sales and the trailing twelve
    months come from windows per customer key (at most one row per calendar month each, so no
    key can overload a task); the four monthly percent ranks use the count-based ranking, so a
    month with many customers is spread over many tasks. Segments: High if 0.8 <= p <= 1,
    Medium if 0.5 <= p <= 0.8, else Low; NULL measures rank lowest. Writes the customer-month
    sales and the gap-free rows to the checkpoint folder, so each is computed once.
    """
    # Customer-month sales are far smaller than the fact and feed the spans and the grid join:
    # materialise them once.
    monthly = cut_lineage(monthly_sales(fact))
    if attributes is None:
        spans = monthly.groupBy("customer_key").agg(F.min("year_month").alias("start_month"), F.max("year_month").alias("end_month"))
    else:
        spans = attributes
    grid = expand_months(spans, "customer_key", "start_month", "end_month", calendar_months(calendar))
    dense = grid.join(monthly, ["customer_key", "year_month"], "left")
    w = Window.partitionBy("customer_key").orderBy("year_month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = w.rowsBetween(-11, Window.currentRow)
    dense = dense.select(
        "customer_key",
        "year_month",
        "sales_amount",
        "sales_order_quantity",
        "item_quantity",
        F.sum("sales_amount").over(running).cast("decimal(38,2)").alias("lifetime_sales_amount"),
        F.sum("sales_order_quantity").over(running).alias("lifetime_sales_order_quantity"),
        F.sum("item_quantity").over(running).alias("lifetime_item_quantity"),
        F.lag("sales_amount", 1).over(w).alias("lm_sales_amount"),
        F.sum("sales_amount").over(trailing).cast("decimal(38,2)").alias("l12m_sales_amount"),
    )
    dense = with_percent_ranks(
        cut_lineage(dense),
        {
            "sales_amount": "monetary_percentile",
            "lifetime_sales_amount": "lifetime_monetary_percentile",
            "lm_sales_amount": "lm_monetary_percentile",
            "l12m_sales_amount": "l12m_monetary_percentile",
        },
        by=["year_month"],
        key=["customer_key", "year_month"],
    )
    def seg(column: str):
        return segment_inclusive(F.col(column))

    return dense.select(
        "customer_key",
        "year_month",
        "sales_amount",
        "sales_order_quantity",
        "item_quantity",
        "monetary_percentile",
        seg("monetary_percentile").alias("monetary_segment"),
        "lifetime_sales_amount",
        "lifetime_sales_order_quantity",
        "lifetime_item_quantity",
        "lifetime_monetary_percentile",
        seg("lifetime_monetary_percentile").alias("lifetime_monetary_segment"),
        "lm_sales_amount",
        "lm_monetary_percentile",
        seg("lm_monetary_percentile").alias("lm_monetary_segment"),
        "l12m_sales_amount",
        "l12m_monetary_percentile",
        seg("l12m_monetary_percentile").alias("l12m_monetary_segment"),
    )


def load_fact_customer_snapshot_by_month(
    spark: SparkSession, root: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    fact = load_fact_sales_order_line(spark, root)
    return fact_customer_snapshot_by_month(fact, dim_date(read_table(spark, root, "code_lists"), start, end))


# --- category sales -----------------------------------------------------------------------


def category_joined_fact(fact: DataFrame, product_categories: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Gross per product, with the level names of each distinct category of the product.

    Lines whose product has no category row, or whose category is not in the dimension, keep
    NULL level names.
    """
    pairs = product_categories.select(F.col("product_id").alias("_pc_product"), F.col("category_id").alias("_pc_category")).distinct()
    levels = category_dim.select(
        F.col("category_key").alias("_cat_key"), *[f"category_level_{k}_name" for k in range(1, 5)]
    )
    # Sum per product first: Spark combines rows inside each task, so a product on a tenth of
    # all lines costs nothing extra, and only one row per product meets the categories.
    f = fact.groupBy("product_key").agg(F.sum("gross_amount").alias("gross_amount"))
    j = f.join(broadcast_if_small(pairs), F.col("product_key") == F.col("_pc_product"), "left")
    return j.join(broadcast_if_small(levels), F.col("_pc_category") == F.col("_cat_key"), "left")


def category_sales(fact: DataFrame, product_categories: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Gross sales per category name at each of the four levels.

    Level 1 counts every line (no category gives a NULL group); levels 2-4 leave out NULL and
    'Undefined' names. The fact is scanned and joined once and unpivoted to (level, name),
    instead of one pass per level.
    """
    j = category_joined_fact(fact, product_categories, category_dim)
    stacked = j.select(
        "gross_amount",
        F.inline(
            F.array(*[
                F.struct(F.lit(k).alias("category_level"), F.col(f"category_level_{k}_name").alias("category_name"))
                for k in range(1, 5)
            ])
        ),
    )
    keep = (F.col("category_level") == 1) | (F.col("category_name").isNotNull() & (F.col("category_name") != F.lit("Undefined")))
    return (
        stacked.filter(keep)
        .groupBy("category_level", "category_name")
        .agg(F.sum("gross_amount").cast("decimal(38,2)").alias("gross_amount"))
        .select(F.col("category_level").cast("int"), "category_name", "gross_amount")
    )


def load_category_sales(spark: SparkSession, root: str) -> DataFrame:
    fact = load_fact_sales_order_line(spark, root)
    return category_sales(fact, read_table(spark, root, "product_categories"), dim_category(read_table(spark, root, "categories")))


# --- reference SQL (DuckDB), used by the tests ----------------------------------------------

# Latest lines left-joined to latest headers, with amounts and the filled keys of the fact.
_FACT_LINES_SQL = LATEST_LINES_AND_HEADERS_SQL + ", " + CUSTOMER_VERSIONS_SQL + """,
j AS (
    SELECT l.order_line_id AS sales_order_line_key, coalesce(l.order_id, 0) AS sales_order_key,
           coalesce(l.stock_item_id, 0) AS product_key, coalesce(l.package_type_id, 0) AS package_type_key,
           coalesce(l.description, 'Undefined') AS description, l.quantity, l.unit_price, l.tax_rate,
           l.quantity * l.unit_price AS gross_amount,
           l.quantity * l.unit_price * l.tax_rate * 0.01 AS tax_amount,
           l.quantity * l.unit_price * (100 - l.tax_rate) * 0.01 AS net_amount,
           l.picking_completed_when::DATE AS picking_completed_when,
           h.order_id AS hid, h.customer_id AS hc, h.order_date, h.expected_delivery_date,
           h.picking_completed_when::DATE AS order_picking_completed_when,
           CASE WHEN h.order_id IS NULL THEN 'Invalid' WHEN h.is_undersupply_backordered THEN 'Undersupply Backordered'
                WHEN NOT h.is_undersupply_backordered THEN 'Not Undersupply Backordered' ELSE 'Undefined' END AS backorder_label,
           coalesce(h.backorder_order_id, -1) AS backorder_order_key, coalesce(h.picked_by_person_id, -1) AS picked_by_person_key,
           coalesce(h.salesperson_person_id, -1) AS salesperson_person_key, coalesce(h.contact_person_id, -1) AS contact_person_key,
           coalesce(h.customer_purchase_order_number, 'Invalid') AS customer_purchase_order_number
    FROM l LEFT JOIN h ON h.order_id = l.order_id
)
"""

FACT_SALES_ORDER_LINE_SQL = _FACT_LINES_SQL + f"""
SELECT sales_order_line_key, sales_order_key,
       {D._key_sql("backorder_label || ',' || package_type_key::VARCHAR")} AS sales_order_line_indicator_key,
       product_key, backorder_order_key, coalesce(v.customer_key, -1) AS customer_key, picked_by_person_key,
       salesperson_person_key, contact_person_key, customer_purchase_order_number, description, quantity, unit_price,
       tax_rate, gross_amount, tax_amount, net_amount, order_date, expected_delivery_date, picking_completed_when,
       order_picking_completed_when
FROM j LEFT JOIN v ON v.customer_id = j.hc
"""

FACT_SALES_ORDER_LINE_POINT_IN_TIME_SQL = _FACT_LINES_SQL + """,
m AS (
    SELECT j.*, v.customer_key,
           row_number() OVER (PARTITION BY j.sales_order_line_key ORDER BY v.b DESC NULLS LAST, v.customer_key DESC NULLS LAST) AS rn
    FROM j LEFT JOIN v ON v.customer_id = j.hc AND j.order_date IS NOT NULL
        AND (v.b IS NULL OR v.b <= j.order_date) AND (v.e IS NULL OR j.order_date <= v.e)
)
SELECT sales_order_line_key, sales_order_key, coalesce(customer_key, -1) AS customer_key, product_key,
       gross_amount, tax_amount, net_amount, order_date
FROM m WHERE rn = 1
"""

DIM_CUSTOMER_ATTRIBUTE_SQL = "WITH f AS (" + FACT_SALES_ORDER_LINE_SQL + """),
a AS (
    SELECT customer_key,
           date_trunc('month', min(order_date))::DATE AS start_month, date_trunc('month', max(order_date))::DATE AS end_month,
           sum(gross_amount) AS lifetime_monetary_amount, count(DISTINCT sales_order_key) AS lifetime_sales_order_quantity,
           coalesce(sum(gross_amount) FILTER (WHERE date_trunc('month', order_date) = DATE '2016-04-01'), 0) AS lastmonth_monetary_amount,
           count(DISTINCT sales_order_key) FILTER (WHERE date_trunc('month', order_date) = DATE '2016-04-01') AS lastmonth_sales_order_quantity,
           coalesce(sum(quantity) FILTER (WHERE date_trunc('month', order_date) = DATE '2016-04-01'), 0) AS lastmonth_item_quantity
    FROM f GROUP BY 1
),
r AS (
    SELECT *, percent_rank() OVER (ORDER BY lifetime_monetary_amount ASC NULLS FIRST) AS p1,
              percent_rank() OVER (ORDER BY lastmonth_monetary_amount ASC NULLS FIRST) AS p2
    FROM a
)
SELECT customer_key, start_month, end_month, lifetime_monetary_amount, lifetime_sales_order_quantity,
       CASE WHEN p1 > 0.8 AND p1 < 1 THEN 'High' WHEN p1 <= 0.5 THEN 'Low' ELSE 'Medium' END AS lifetime_monetary_segment,
       lastmonth_monetary_amount, lastmonth_sales_order_quantity, lastmonth_item_quantity,
       CASE WHEN p2 > 0.8 AND p2 < 1 THEN 'High' WHEN p2 <= 0.5 THEN 'Low' ELSE 'Medium' END AS lastmonth_monetary_segment
FROM r
"""

CATEGORY_SALES_SQL = "WITH f AS (" + FACT_SALES_ORDER_LINE_SQL + "), dc AS (" + D.DIM_CATEGORY_SQL + """),
pc AS (SELECT DISTINCT product_id, category_id FROM product_categories),
x AS (
    SELECT f.gross_amount, d.category_level_1_name AS n1, d.category_level_2_name AS n2, d.category_level_3_name AS n3, d.category_level_4_name AS n4
    FROM f LEFT JOIN pc ON pc.product_id = f.product_key LEFT JOIN dc d ON d.category_key = pc.category_id
)
SELECT 1 AS category_level, n1 AS category_name, sum(gross_amount) AS gross_amount FROM x GROUP BY 2
UNION ALL SELECT 2, n2, sum(gross_amount) FROM x WHERE n2 IS NOT NULL AND n2 <> 'Undefined' GROUP BY 2
UNION ALL SELECT 3, n3, sum(gross_amount) FROM x WHERE n3 IS NOT NULL AND n3 <> 'Undefined' GROUP BY 2
UNION ALL SELECT 4, n4, sum(gross_amount) FROM x WHERE n4 IS NOT NULL AND n4 <> 'Undefined' GROUP BY 2
"""


def _inclusive_segment_sql(p: str) -> str:
    return f"CASE WHEN {p} BETWEEN 0.8 AND 1 THEN 'High' WHEN {p} BETWEEN 0.5 AND 0.8 THEN 'Medium' ELSE 'Low' END"


# The monthly snapshot with plain windows and percent_rank per month, over the default calendar.
FACT_CUSTOMER_SNAPSHOT_BY_MONTH_SQL = "WITH f AS (" + FACT_SALES_ORDER_LINE_SQL + f"""),
o AS (
    SELECT customer_key, sales_order_key, min(date_trunc('month', order_date))::DATE AS year_month,
           sum(gross_amount) AS g, sum(quantity) AS q
    FROM f GROUP BY 1, 2
),
m AS (
    SELECT customer_key, year_month, sum(g) AS sales_amount, count(*) AS sales_order_quantity, sum(q) AS item_quantity
    FROM o GROUP BY 1, 2
),
spans AS (SELECT customer_key, min(year_month) AS s, max(year_month) AS e FROM m WHERE year_month IS NOT NULL GROUP BY 1),
grid AS (
    SELECT customer_key, g::DATE AS year_month
    FROM spans, generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 MONTH) t(g)
    WHERE g BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2030-12-01'
),
d AS (
    SELECT grid.customer_key, grid.year_month, m.sales_amount, m.sales_order_quantity, m.item_quantity
    FROM grid LEFT JOIN m ON m.customer_key = grid.customer_key AND m.year_month = grid.year_month
),
w AS (
    SELECT *,
           sum(sales_amount) OVER run AS lifetime_sales_amount,
           sum(sales_order_quantity) OVER run AS lifetime_sales_order_quantity,
           sum(item_quantity) OVER run AS lifetime_item_quantity,
           lag(sales_amount) OVER (PARTITION BY customer_key ORDER BY year_month) AS lm_sales_amount,
           sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY year_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS l12m_sales_amount
    FROM d
    WINDOW run AS (PARTITION BY customer_key ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r AS (
    SELECT *,
           percent_rank() OVER (PARTITION BY year_month ORDER BY sales_amount ASC NULLS FIRST) AS monetary_percentile,
           percent_rank() OVER (PARTITION BY year_month ORDER BY lifetime_sales_amount ASC NULLS FIRST) AS lifetime_monetary_percentile,
           percent_rank() OVER (PARTITION BY year_month ORDER BY lm_sales_amount ASC NULLS FIRST) AS lm_monetary_percentile,
           percent_rank() OVER (PARTITION BY year_month ORDER BY l12m_sales_amount ASC NULLS FIRST) AS l12m_monetary_percentile
    FROM w
)
SELECT customer_key, year_month, sales_amount, sales_order_quantity, item_quantity,
       monetary_percentile, {_inclusive_segment_sql("monetary_percentile")} AS monetary_segment,
       lifetime_sales_amount, lifetime_sales_order_quantity, lifetime_item_quantity,
       lifetime_monetary_percentile, {_inclusive_segment_sql("lifetime_monetary_percentile")} AS lifetime_monetary_segment,
       lm_sales_amount, lm_monetary_percentile, {_inclusive_segment_sql("lm_monetary_percentile")} AS lm_monetary_segment,
       l12m_sales_amount, l12m_monetary_percentile, {_inclusive_segment_sql("l12m_monetary_percentile")} AS l12m_monetary_segment
FROM r
"""
