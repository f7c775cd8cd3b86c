"""Warehouse invariants, hand-built quirk cases, the full build and the segment model."""

from __future__ import annotations

import datetime as dt
import decimal
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.labels import segment_exclusive, segment_inclusive
from ledgerloom.plans import dimensions as D
from ledgerloom.plans import facts as FA
from ledgerloom.plans import staging as S
from ledgerloom.sources.tables import read_table


def test_point_in_time_fact_keeps_gross_of_latest_lines(spark, sf):
    pit = FA.load_fact_sales_order_line_point_in_time(spark, sf)
    lines = S.load_order_lines_latest(spark, sf)
    a = pit.agg(F.sum("gross_amount")).first()[0]
    b = lines.agg(F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price"))).first()[0]
    assert a == b
    assert pit.count() == lines.count() == pit.select("sales_order_line_key").distinct().count()


def test_segment_boundaries():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    ps = [0.0, 0.5, 0.5000001, 0.8, 0.81, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    rows = df.select("p", segment_exclusive(F.col("p")).alias("x"), segment_inclusive(F.col("p")).alias("i")).collect()
    got = {r.p: (r.x, r.i) for r in rows}
    assert got[1.0] == ("Medium", "High")
    assert got[0.8] == ("Medium", "High")
    assert got[0.5] == ("Low", "Medium")
    assert got[0.81] == ("High", "High")


def test_dim_date_iso_week_and_leap_day(spark, sf):
    cal = D.load_dim_date(spark, sf)
    r = cal.filter(F.col("date") == dt.date(2021, 1, 3)).first()
    assert (r.year_week_number, r.year_week, r.day_of_week, r.is_weekday_or_weekend) == ("202053", "2020/W53", "Sunday", "Weekend")
    ymc = D.load_dim_year_month_comparing(spark, sf)
    leap = ymc.filter((F.col("date_for_reporting") == dt.date(2016, 2, 29)) & (F.col("comparing_type") == "Last Year")).first()
    assert leap.date_for_joining == dt.date(2015, 2, 28)


def test_snapshot_lifetime_matches_attribute_when_calendar_covers_orders(spark, sf):
    # Lines without an order date fall outside every calendar, so the invariant holds on dated lines.
    fact = FA.load_fact_sales_order_line(spark, sf).filter(F.col("order_date").isNotNull())
    snap = FA.fact_customer_snapshot_by_month(fact, D.load_dim_date(spark, sf))
    attr = FA.dim_customer_attribute(fact)
    w = Window.partitionBy("customer_key").orderBy(F.col("year_month").desc())
    last = snap.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("customer_key", "lifetime_sales_amount")
    j = last.join(attr.select("customer_key", "lifetime_monetary_amount"), "customer_key")
    bad = j.filter(~F.col("lifetime_sales_amount").eqNullSafe(F.col("lifetime_monetary_amount"))).count()
    assert bad == 0 and j.count() > 0


def test_categories_with_missing_links(spark):
    # made-up rows: a root, a full branch, a dangling parent, a deep node without a parent, no name
    rows = [(1, "a", None, 1), (2, "b", 1, 2), (3, "c", 2, 3), (4, "d", 3, 4), (5, "e", 99, 2), (6, "f", None, 4), (7, None, 0, 1), (8, "g", 7, None)]
    got = {r.category_key: r for r in D.dim_category(spark.createDataFrame(rows, "category_id long, category_name string, parent_category_id long, category_level long")).collect()}
    levels = {k: [(r[f"category_level_{i}_key"], r[f"category_level_{i}_name"]) for i in range(1, 5)] for k, r in got.items()}
    below = (0, "Undefined")
    assert levels == {
        1: [(1, "a"), below, below, below],
        2: [(1, "a"), (2, "b"), below, below],
        3: [(1, "a"), (2, "b"), (3, "c"), below],
        4: [(1, "a"), (2, "b"), (3, "c"), (4, "d")],
        5: [(None, None), (5, "e"), below, below],
        6: [(None, None), (None, None), (None, None), (6, "f")],
        7: [(7, "Undefined"), below, below, below],
    }
    assert [got[k].parent_category_name for k in (1, 2, 5, 7)] == [None, "a", None, None]


def test_sorted_outputs_come_back_in_order(spark, sf):
    members = [r.customer_id for r in D.load_dim_customer_membership(spark, sf).collect()]
    assert members == sorted(members)
    dates = [r.date_for_reporting for r in D.load_dim_year_month_comparing(spark, sf).collect()]
    assert dates == sorted(dates)
