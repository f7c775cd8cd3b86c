"""Sales analytics over the current order lines and headers.

Every report starts from ``counted_lines`` (latest line versions joined to latest headers, with
``gross`` = quantity x unit price) and aggregates in two steps where a distinct count is
needed: first to the order grain, then to the report grain. The first step is a plain
grouped sum, so Spark combines rows inside each task before the shuffle, and a customer or
item holding a large share of all lines never lands whole on one task. Lookups (people,
suppliers, code lists) join the already aggregated rows, so they touch a few thousand rows
instead of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import GROSS_TYPE
from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.operators.ranking import with_percent_rank
from ledgerloom.operators.sizing import broadcast_if_small
from ledgerloom.plans.staging import (
    code_set,
    counted_lines,
    holidays,
    order_lines_latest,
    sales_orders_latest,
    HEADER_ATTRIBUTE_COLUMNS,
    LATEST_LINES_AND_HEADERS_SQL,
    LINE_MEASURE_COLUMNS,
    STATE_PROVINCE_DETAILS,
)
from ledgerloom.sources.tables import read_table


def _sum_gross(c: str = "gross") -> F.Column:
    return F.sum(c).cast(GROSS_TYPE)


def current_lines(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Latest lines with their latest header (see ``counted_lines``)."""
    return counted_lines(
        order_lines_latest(read_table(spark, root, "order_lines"), LINE_MEASURE_COLUMNS),
        sales_orders_latest(read_table(spark, root, "sales_orders"), HEADER_ATTRIBUTE_COLUMNS),
        **kw,
    )


# --- customer spend ------------------------------------------------------------------------


def customer_monthly_spend(lines: DataFrame) -> DataFrame:
    """Per customer and order month: gross, distinct orders and the lifetime gross so far.

    The running total is a window per customer over its months (one row per month), so no
    customer can outgrow a task however many lines it has.
    """
    orders = lines.groupBy("customer_id", month_start(F.col("order_date")).alias("month"), "order_id").agg(_sum_gross().alias("_g"))
    monthly = orders.groupBy("customer_id", "month").agg(_sum_gross("_g").alias("gross_amount"), F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("customer_id", "month", "gross_amount", "orders", F.sum("gross_amount").over(w).cast(GROSS_TYPE).alias("lifetime_gross_amount"))


def load_customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return customer_monthly_spend(current_lines(spark, root, require_customer=True, require_date=True))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order in each month from then on.

    ``orders`` has one row per order. Customers are reduced to one row per month with an order
    before any join; months without orders come from the calendar, so every cohort is gap-free.
    """
    dated = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = dated.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = active.join(first, "customer_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.filter("month = cohort").select("cohort", F.col("active_customers").alias("cohort_customers"))
    last = counts.agg(F.max("month").alias("last"))  # one row
    every = F.explode(F.expr("sequence(cohort, last, interval 1 month)"))
    months = sizes.crossJoin(F.broadcast(last)).select("cohort", "cohort_customers", every.alias("month"))
    n = F.coalesce("active_customers", F.lit(0).cast("bigint"))
    return months.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_customers", n.alias("active_customers"), (n / F.col("cohort_customers")).alias("retention")
    )


def load_customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(sales_orders_latest(read_table(spark, root, "sales_orders"), ("customer_id", "order_date")))


def late_picking_by_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines picked after the day promised for delivery, per month of the order.

    ``lines`` and ``headers`` are current versions. Lines without a header, an order date or a
    promised date are left out. ``late_share`` refers to picked lines and is NULL where there are none.
    """
    dated = headers.select("order_id", "order_date", "expected_delivery_date").dropna()
    picked = utc_date(F.col("picking_completed_when"))
    rows = lines.select("order_id", picked.alias("picked")).join(dated, "order_id")
    counts = rows.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("picked").isNull()).alias("unpicked"),
        F.count_if(F.col("picked") > F.col("expected_delivery_date")).alias("late"),
    )
    return counts.withColumn("late_share", F.try_divide(F.col("late").cast("double"), F.col("lines") - F.col("unpicked")))


def load_late_picking_by_month(spark: SparkSession, root: str) -> DataFrame:
    lines = order_lines_latest(read_table(spark, root, "order_lines"), ("order_id", "picking_completed_when"))
    return late_picking_by_month(lines, sales_orders_latest(read_table(spark, root, "sales_orders"), ("order_date", "expected_delivery_date")))


def customer_lifetime_gross(lines: DataFrame) -> DataFrame:
    """Per header customer (non-NULL): lifetime gross, NULL when no line has a gross."""
    return lines.groupBy("customer_id").agg(_sum_gross().alias("gross_amount"))


def global_percent_rank(lines: DataFrame) -> DataFrame:
    """Percent rank of each customer's lifetime gross over all customers.

    Uses the count-based rank (``operators.ranking``), not a window without partitions, so no
    single task sorts every customer.
    """
    g = customer_lifetime_gross(lines)
    return with_percent_rank(g, "gross_amount", "percent_rank").select("customer_id", "gross_amount", "percent_rank")


def load_global_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return global_percent_rank(current_lines(spark, root, require_customer=True))


# --- monthly and daily totals -----------------------------------------------------------------


def monthly_gross(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(_sum_gross().alias("gross_amount"))


def sales_year_over_year(lines: DataFrame) -> DataFrame:
    """Monthly gross next to the gross of the same month a year earlier (NULL if none)."""
    m = monthly_gross(lines)
    prev = m.select(F.add_months(F.col("month"), 12).alias("month"), F.col("gross_amount").alias("last_year_gross_amount"))
    return m.join(prev, "month", "left").select("month", "gross_amount", "last_year_gross_amount")


def load_sales_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_year_over_year(current_lines(spark, root, require_date=True))


def sales_by_day_type(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Lines and gross on weekdays and weekends, holidays and other days.

    Lines are first summed per order date; only those daily rows meet the holiday dates.
    """
    daily = lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("_n"), _sum_gross().alias("_g"))
    hol = holidays(code_lists).select(F.col("holiday_date").alias("order_date")).filter(F.col("order_date").isNotNull()).distinct()
    flagged = daily.join(broadcast_if_small(hol.withColumn("_hol", F.lit(True))), "order_date", "left")
    day_type = F.when(F.dayofweek("order_date").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    is_holiday = F.when(F.col("_hol"), F.lit("Holiday")).otherwise(F.lit("Not Holiday"))
    return flagged.groupBy(day_type.alias("day_type"), is_holiday.alias("is_holiday")).agg(
        F.sum("_n").alias("lines"), _sum_gross("_g").alias("gross_amount")
    )


def load_sales_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_day_type(current_lines(spark, root, require_date=True), read_table(spark, root, "code_lists"))


# --- by supplier, salesperson, country, package type ------------------------------------------


def supplier_sales(lines: DataFrame, stock_items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines and gross per supplier of the ordered items (NULL group for unknown suppliers).

    Lines are summed per stock item first: a hot item collapses inside each task.
    """
    items = lines.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("_n"), _sum_gross().alias("_g"))
    si = stock_items.select("stock_item_id", "supplier_id")
    sup = suppliers.select("supplier_id", "supplier_name")
    j = items.join(si, "stock_item_id", "left").join(sup, "supplier_id", "left")
    return j.groupBy("supplier_id").agg(
        F.max("supplier_name").alias("supplier_name"), F.sum("_n").alias("lines"), _sum_gross("_g").alias("gross_amount")
    )


def load_supplier_sales(spark: SparkSession, root: str) -> DataFrame:
    lines = order_lines_latest(read_table(spark, root, "order_lines"), ("stock_item_id", "quantity", "unit_price")).select(
        "stock_item_id", (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(GROSS_TYPE).alias("gross")
    )
    return supplier_sales(lines, read_table(spark, root, "stock_items"), read_table(spark, root, "suppliers"))


def salesperson_monthly_sales(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Orders and gross per salesperson (NULL included) and order month, with the full name."""
    orders = lines.groupBy("salesperson_person_id", month_start(F.col("order_date")).alias("month"), "order_id").agg(_sum_gross().alias("_g"))
    monthly = orders.groupBy("salesperson_person_id", "month").agg(F.count(F.lit(1)).alias("orders"), _sum_gross("_g").alias("gross_amount"))
    names = people.select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    return monthly.join(names, "salesperson_person_id", "left").select("salesperson_person_id", "full_name", "month", "orders", "gross_amount")


def load_salesperson_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return salesperson_monthly_sales(current_lines(spark, root, require_date=True), read_table(spark, root, "people"))


def customer_countries(customers: DataFrame, code_lists: DataFrame) -> DataFrame:
    """customer_id -> country_name through delivery city and state province (NULL on a miss)."""
    cities = code_set(code_lists, "city").select(F.col("code_id").alias("delivery_city_id"), F.col("parent_code_id").alias("_state"))
    states = code_set(code_lists, "state_province").select(
        F.col("code_id").alias("_state"), F.from_json("details", STATE_PROVINCE_DETAILS)["country_name"].alias("country_name")
    )
    c = customers.select("customer_id", "delivery_city_id")
    return c.join(broadcast_if_small(cities.distinct()), "delivery_city_id", "left").join(broadcast_if_small(states.distinct()), "_state", "left").select(
        "customer_id", "country_name"
    )


def sales_by_delivery_country(lines: DataFrame, customers: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Lines, distinct customers and gross per country of the customer's delivery city."""
    per_customer = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), _sum_gross().alias("_g"))
    j = per_customer.join(customer_countries(customers, code_lists), "customer_id", "left")
    return j.groupBy("country_name").agg(
        F.sum("_n").alias("lines"), F.count("customer_id").alias("customers"), _sum_gross("_g").alias("gross_amount")
    )


def load_sales_by_delivery_country(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_delivery_country(current_lines(spark, root), read_table(spark, root, "customers"), read_table(spark, root, "code_lists"))


def backorder_share_by_package_type(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Per package type (NULL included): lines, lines on backordered orders and their share."""
    per_type = lines.groupBy("package_type_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("is_undersupply_backordered"), F.lit(1))).alias("backordered")
    )
    names = code_set(code_lists, "package_type").select(F.col("code_id").alias("package_type_id"), F.col("code_name").alias("package_type_name")).distinct()
    j = per_type.join(broadcast_if_small(names), "package_type_id", "left")
    return j.select("package_type_id", "package_type_name", "lines", "backordered", (F.col("backordered") / F.col("lines")).cast("double").alias("share"))


def load_backorder_share_by_package_type(spark: SparkSession, root: str) -> DataFrame:
    return backorder_share_by_package_type(current_lines(spark, root), read_table(spark, root, "code_lists"))


# --- approximate reports ------------------------------------------------------------------------


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (relative error ~rsd).

    Each task keeps one fixed-size sketch per month, so the shuffle is bounded by the number
    of months whatever the number of customers.
    """
    return lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def load_approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(current_lines(spark, root, require_customer=True, require_date=True))


LIFETIME_QUANTILES = (0.5, 0.8)


def approx_lifetime_quantiles(lines: DataFrame, quantiles=LIFETIME_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Lifetime gross at the given quantiles of the customer distribution (rank error 1/accuracy).

    A Greenwald-Khanna sketch per task, merged once: the sketch size depends on ``accuracy``,
    not on the number of customers.
    """
    g = customer_lifetime_gross(lines).filter(F.col("gross_amount").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = g.agg(F.percentile_approx(F.col("gross_amount").cast("double"), qs, accuracy).alias("_t"))
    return est.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_t").alias("threshold"))))


def load_approx_lifetime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_lifetime_quantiles(current_lines(spark, root, require_customer=True))


def approx_lifetime_segments(lines: DataFrame, grid: int = 1000, accuracy: int = 20000) -> DataFrame:
    """Lifetime value segment of every customer from an estimated percent rank.

    The distribution of lifetime gross is summarised by ``grid`` + 1 quantiles from one
    sketch (a fixed-size array joined to every row, whatever the customer count). A customer's
    share of customers below it is read off that grid; customers with a NULL amount rank
    lowest (share 0). Only a unique maximum has rank 1, which two exact aggregates (max and its
    count) decide. Segments: High if 0.8 < p < 1, Low if p <= 0.5, else Medium.
    """
    g = customer_lifetime_gross(lines).cache()
    x = F.col("gross_amount").cast("double")
    probs = F.array(*[F.lit(i / grid) for i in range(grid + 1)])
    stats = g.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("gross_amount").alias("_nn"),
        F.max(x).alias("_max"),
        F.percentile_approx(x, probs, accuracy).alias("_grid"),
    )
    top = g.join(stats.select("_max"), x == F.col("_max")).agg(F.count(F.lit(1)).alias("_at_max"))
    s = stats.crossJoin(top)
    j = g.crossJoin(F.broadcast(s))
    k = F.size(F.filter(F.col("_grid"), lambda v: v < x))
    below = (F.col("_n") - F.col("_nn")) + F.col("_nn") * F.greatest(k - F.lit(0.5), F.lit(0.0)) / F.lit(grid)
    est = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(below / (F.col("_n") - 1))
    p = (
        F.when(F.col("gross_amount").isNull(), F.lit(0.0))
        .when((x == F.col("_max")) & (F.col("_at_max") == 1), F.lit(1.0))
        .otherwise(F.least(est, F.lit(0.999999)))
    )
    seg = F.when((p > 0.8) & (p < 1), F.lit("High")).when(p <= 0.5, F.lit("Low")).otherwise(F.lit("Medium"))
    return j.select("customer_id", "gross_amount", seg.alias("segment"))


def load_approx_lifetime_segments(spark: SparkSession, root: str) -> DataFrame:
    return approx_lifetime_segments(current_lines(spark, root, require_customer=True))


def approx_top_items_by_quantity(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock items whose total ordered quantity exceeds ``share`` of the grand total.

    Totals per item are combined inside each task before the shuffle, so the shuffle carries
    at most one row per item per task (bounded by the item catalogue, not by the line
    count) and the hot item costs nothing extra. Estimates are therefore exact; the report
    keeps every item above 1% of the total, which includes every item above 2% and none below
    0.5%.
    """
    q = lines.filter(F.col("quantity").isNotNull())
    per_item = q.groupBy("stock_item_id").agg(F.sum("quantity").alias("_q"))
    total = per_item.agg(F.sum("_q").alias("_t"))
    j = per_item.filter(F.col("stock_item_id").isNotNull()).crossJoin(F.broadcast(total))
    return j.filter(F.col("_q") > F.col("_t") * F.lit(share)).select("stock_item_id", F.col("_q").cast("double").alias("quantity_estimate"))


def load_approx_top_items_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_items_by_quantity(order_lines_latest(read_table(spark, root, "order_lines"), ("stock_item_id", "quantity")))


# --- forecast -----------------------------------------------------------------------------------


def monthly_sales_forecast(lines: DataFrame, horizon: int = 3) -> DataFrame:
    """Gross sales forecast for the ``horizon`` months after the last month with sales.

    Model: a least-squares linear trend over the month index times a multiplicative
    seasonal factor per calendar month (mean ratio of actual to trend in that month, 1 when
    unseen). Trend and factors are Spark aggregates over the monthly series, which has one
    row per month. A trailing month that is much lower than its trend (a partial month) is
    kept, as the data defines the series.
    """
    m = monthly_gross(lines).filter(F.col("month").isNotNull()).select(
        "month", F.col("gross_amount").cast("double").alias("y"), F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int").alias("t")
    )
    fit = m.agg(
        F.covar_pop("t", "y").alias("_cov"),
        F.var_pop("t").alias("_var"),
        F.avg("t").alias("_tbar"),
        F.avg("y").alias("_ybar"),
        F.max("month").alias("_last"),
        F.max("t").alias("_tlast"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    fit = fit.select("*", slope.alias("_b"), (F.col("_ybar") - slope * F.col("_tbar")).alias("_a"))
    trend = F.col("_a") + F.col("_b") * F.col("t")
    seasonal = (
        m.crossJoin(fit)
        .filter(trend != 0)
        .groupBy(F.month("month").alias("_moy"))
        .agg(F.avg(F.col("y") / trend).alias("_factor"))
    )
    future = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")).select(
        F.add_months("_last", F.col("_h")).alias("month"), (F.col("_tlast") + F.col("_h")).alias("t"), "_a", "_b"
    )
    f = future.join(F.broadcast(seasonal), F.month("month") == F.col("_moy"), "left")
    value = (F.col("_a") + F.col("_b") * F.col("t")) * F.coalesce(F.col("_factor"), F.lit(1.0))
    return f.select("month", F.greatest(value, F.lit(0.0)).alias("forecast_gross_amount"), (F.col("_a") + F.col("_b") * F.col("t")).alias("trend_gross_amount"))


def load_monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_forecast(current_lines(spark, root, require_date=True))


# --- reference SQL (DuckDB), used by the tests ----------------------------------------------

CUSTOMER_MONTHLY_SPEND_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, c AS (
    SELECT h.customer_id, date_trunc('month', h.order_date)::DATE AS month, l.order_id, l.quantity * l.unit_price AS gross
    FROM l JOIN h ON l.order_id = h.order_id
    WHERE h.customer_id IS NOT NULL AND h.order_date IS NOT NULL
),
m AS (SELECT customer_id, month, sum(gross) AS gross_amount, count(DISTINCT order_id) AS orders FROM c GROUP BY 1, 2)
SELECT customer_id, month, gross_amount, orders,
       sum(gross_amount) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lifetime_gross_amount
FROM m
"""

CUSTOMER_COHORT_RETENTION_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, a AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM h WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_customers FROM f GROUP BY 1),
g AS (
    SELECT s.*, unnest(generate_series(cohort, (SELECT max(month) FROM a), INTERVAL 1 MONTH))::DATE AS month
    FROM s
)
SELECT g.cohort, g.month, g.cohort_customers, count(f.customer_id) AS active_customers,
       count(f.customer_id) / g.cohort_customers AS retention
FROM g LEFT JOIN (a JOIN f USING (customer_id)) f ON f.cohort = g.cohort AND f.month = g.month
GROUP BY g.cohort, g.month, g.cohort_customers
"""

LATE_PICKING_BY_MONTH_SQL = LATEST_LINES_AND_HEADERS_SQL + """
SELECT date_trunc('month', h.order_date)::DATE AS month, count(*) AS lines,
       count(*) FILTER (WHERE l.picking_completed_when IS NULL) AS unpicked,
       count(*) FILTER (WHERE l.picking_completed_when::DATE > h.expected_delivery_date) AS late,
       late / nullif(lines - unpicked, 0) AS late_share
FROM l JOIN h ON h.order_id = l.order_id WHERE h.order_date IS NOT NULL AND h.expected_delivery_date IS NOT NULL GROUP BY 1
"""

GLOBAL_PERCENT_RANK_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, g AS (
    SELECT h.customer_id, sum(l.quantity * l.unit_price) AS gross_amount
    FROM l JOIN h ON l.order_id = h.order_id WHERE h.customer_id IS NOT NULL GROUP BY 1
)
SELECT customer_id, gross_amount, percent_rank() OVER (ORDER BY gross_amount ASC NULLS FIRST) AS percent_rank FROM g
"""

SALES_YEAR_OVER_YEAR_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, m AS (
    SELECT date_trunc('month', h.order_date)::DATE AS month, sum(l.quantity * l.unit_price) AS g
    FROM l JOIN h ON l.order_id = h.order_id WHERE h.order_date IS NOT NULL GROUP BY 1
)
SELECT a.month, a.g AS gross_amount, b.g AS last_year_gross_amount
FROM m a LEFT JOIN m b ON b.month = (a.month - INTERVAL 12 MONTH)::DATE
"""

SALES_BY_DAY_TYPE_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, hol AS (SELECT DISTINCT code_date AS d FROM code_lists WHERE code_set = 'holiday' AND code_date IS NOT NULL)
SELECT CASE WHEN dayofweek(h.order_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE WHEN hol.d IS NOT NULL THEN 'Holiday' ELSE 'Not Holiday' END AS is_holiday,
       count(*) AS lines, sum(l.quantity * l.unit_price) AS gross_amount
FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN hol ON hol.d = h.order_date
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2
"""

SUPPLIER_SALES_SQL = LATEST_LINES_AND_HEADERS_SQL + """
SELECT s.supplier_id, max(sp.supplier_name) AS supplier_name, count(*) AS lines, sum(l.quantity * l.unit_price) AS gross_amount
FROM l LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
LEFT JOIN suppliers sp ON sp.supplier_id = s.supplier_id
GROUP BY 1
"""

SALESPERSON_MONTHLY_SALES_SQL = LATEST_LINES_AND_HEADERS_SQL + """
SELECT h.salesperson_person_id, p.full_name, date_trunc('month', h.order_date)::DATE AS month,
       count(DISTINCT l.order_id) AS orders, sum(l.quantity * l.unit_price) AS gross_amount
FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN people p ON p.person_id = h.salesperson_person_id
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

SALES_BY_DELIVERY_COUNTRY_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, st AS (SELECT DISTINCT code_id, json_extract_string(details, '$.country_name') AS country_name FROM code_lists WHERE code_set = 'state_province'),
ct AS (SELECT DISTINCT code_id, parent_code_id FROM code_lists WHERE code_set = 'city')
SELECT st.country_name, count(*) AS lines, count(DISTINCT h.customer_id) AS customers, sum(l.quantity * l.unit_price) AS gross_amount
FROM l JOIN h ON l.order_id = h.order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN ct ON ct.code_id = c.delivery_city_id
LEFT JOIN st ON st.code_id = ct.parent_code_id
GROUP BY 1
"""

BACKORDER_SHARE_BY_PACKAGE_TYPE_SQL = LATEST_LINES_AND_HEADERS_SQL + """
, pt AS (SELECT DISTINCT code_id, code_name FROM code_lists WHERE code_set = 'package_type')
SELECT l.package_type_id, pt.code_name AS package_type_name, count(*) AS lines,
       count(*) FILTER (WHERE h.is_undersupply_backordered) AS backordered,
       (count(*) FILTER (WHERE h.is_undersupply_backordered))::DOUBLE / count(*) AS share
FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN pt ON pt.code_id = l.package_type_id
GROUP BY 1, 2
"""
