"""Monthly sales as they were known at the end of each later month, while order lines were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import GROSS_TYPE, gross_amount
from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.operators.versions import latest_of_copies
from ledgerloom.plans.staging import sales_orders_latest
from ledgerloom.sources.tables import read_table


def monthly_sales_as_known(order_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per order month and later month (``known_at``): the lines and gross sales known at its end.

    ``order_lines`` has all versions of each line. A version adds its line and amount in the month of
    its edit, and the next one takes them back, so every version is read once, whatever the number of
    months. Running totals then cover one row per pair of months. Headers are taken as they are now.
    """
    edited = order_lines.select("order_line_id", "last_edited_when", "order_id", gross_amount(F.col("quantity"), F.col("unit_price")).alias("gross"))
    edited = edited.withColumn("since", month_start(utc_date(F.col("last_edited_when"))))
    last = edited.agg(F.max("since").alias("last"))
    versions = latest_of_copies(edited, ["order_line_id", "since"], "last_edited_when")
    versions = versions.withColumn("until", F.lead("since").over(Window.partitionBy("order_line_id").orderBy("since")))
    dated = headers.filter(F.col("order_date").isNotNull()).select("order_id", month_start(F.col("order_date")).alias("month"))
    steps = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    changes = versions.join(dated, "order_id").select("month", "gross", F.explode(steps).alias("step")).filter(F.col("step.at").isNotNull())
    sign = F.col("step.sign")
    # edits before the order month count from that month on
    sums = changes.groupBy("month", F.greatest("month", "step.at").alias("known_at")).agg(
        F.sum(sign).alias("lines"),
        F.sum(F.when(F.col("gross").isNotNull(), sign)).alias("priced"),
        F.sum(F.when(sign > 0, F.col("gross")).otherwise(-F.col("gross"))).cast(GROSS_TYPE).alias("gross"),
    )
    months = dated.select("month").distinct().crossJoin(last).filter(F.col("month") <= F.col("last"))
    grid = months.select("month", F.explode(F.expr("sequence(month, last, interval 1 month)")).alias("known_at"))
    so_far = Window.partitionBy("month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = grid.join(sums, ["month", "known_at"], "left").select(
        "month", "known_at", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "priced", "gross")]
    )
    amount = F.when(F.col("priced") > 0, F.col("gross")).cast(GROSS_TYPE)
    return known.filter(F.col("lines") > 0).select("month", "known_at", "lines", amount.alias("gross_amount"))


def load_monthly_sales_as_known(spark: SparkSession, root: str) -> DataFrame:
    headers = sales_orders_latest(read_table(spark, root, "sales_orders"), ("order_date",))
    return monthly_sales_as_known(read_table(spark, root, "order_lines"), headers)


# --- reference SQL (DuckDB), used by the tests ----------------------------------------------

# Looks up the version of every line anew for each month.
MONTHLY_SALES_AS_KNOWN_SQL = """
WITH h AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1
),
v AS (SELECT *, date_trunc('month', last_edited_when AT TIME ZONE 'UTC')::DATE AS edited FROM (SELECT * REPLACE (last_edited_when::TIMESTAMPTZ AS last_edited_when) FROM order_lines)),
months AS (
    SELECT unnest(generate_series(least((SELECT min(edited) FROM v), (SELECT date_trunc('month', min(order_date))::DATE FROM h)), (SELECT max(edited) FROM v), INTERVAL 1 MONTH))::DATE AS known_at
),
known AS (
    SELECT known_at, v.* FROM months JOIN v ON v.edited <= known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, order_line_id ORDER BY last_edited_when DESC) = 1
)
SELECT date_trunc('month', h.order_date)::DATE AS month, known_at, count(*) AS lines, sum(quantity * unit_price) AS gross_amount
FROM known JOIN h ON h.order_id = known.order_id
WHERE date_trunc('month', h.order_date) <= known_at
GROUP BY 1, 2
"""
