"""What jobs keep in memory, send to the driver and shuffle follows the rows they need."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pyarrow as pa
import pytest
from conftest import spark_rows
from pyspark.sql import functions as F
from ledgerloom.operators.versions import latest_whole_rows
from ledgerloom.plans import checks as K
from ledgerloom.plans import facts as FA
from ledgerloom.plans import fixes as X
from ledgerloom.plans.staging import order_lines_latest
from ledgerloom.sources.tables import read_table


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_point_in_time_stream_shuffles_no_texts_of_lines(spark, sf):
    lines, headers, versions = FA.load_fact_inputs(spark, sf)
    fact = FA.point_in_time_fact(lines, FA.point_in_time_headers(headers, versions), ["last_edited_when"])
    assert "description" not in _plan(fact.select(*FA.POINT_IN_TIME_COLUMNS, "last_edited_when"))


def test_fact_by_month_equals_the_fact(spark, sf):
    inputs = FA.load_fact_inputs(spark, sf)
    by_month = FA.fact_by_month(*inputs)
    cols = list(FA.FACT_COLUMNS)
    assert spark_rows(by_month, cols) == spark_rows(FA.fact_sales_order_line(*inputs), cols)
    dealt = next(line for line in _plan(by_month).splitlines() if "REBALANCE" in line)
    assert "gross_amount" not in dealt


def test_lines_bring_their_order_id_to_the_fact_once(spark, sf):
    by_month = FA.fact_by_month(*FA.load_fact_inputs(spark, sf))
    plan = by_month._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = [line for line in plan if " AS _l_order_id" in line]
    assert joined and not [line for line in joined if " AS sales_order_key" in line]


def test_versions_merged_with_picking_dates_give_the_same_fact(spark, sf):
    lines, headers = (read_table(spark, sf, name) for name in ("order_lines", "sales_orders"))
    merged = [latest_whole_rows(FA.with_picking_date(t), key, "last_edited_when") for t, key in ((lines, "order_line_id"), (headers, "order_id"))]
    assert "timestamp" not in {kind for t in merged for name, kind in t.dtypes if name != "last_edited_when"}
    inputs, cols = FA.load_fact_inputs(spark, sf), list(FA.FACT_COLUMNS)
    assert spark_rows(FA.fact_by_month(*merged, inputs[2]), cols) == spark_rows(FA.fact_sales_order_line(*inputs), cols)


def test_lines_without_a_header_stay_in_the_fact_by_month(spark):
    # Made-up rows: an order 0, a line without an order, one of an unknown order, a header without a customer or a date.
    lines = "order_line_id long, order_id long, stock_item_id long, package_type_id long, description string, quantity long, unit_price decimal(18,2), tax_rate decimal(18,3), picking_completed_when timestamp"
    headers = (
        "order_id long, customer_id long, salesperson_person_id long, picked_by_person_id long, contact_person_id long, backorder_order_id long, "
        "order_date date, expected_delivery_date date, customer_purchase_order_number string, is_undersupply_backordered boolean, picking_completed_when timestamp"
    )
    picked = dt.datetime(2016, 3, 1, 23, 59)
    l = spark.createDataFrame([(i, order, 1, 2, None, 3, Decimal(4), None, picked) for i, order in enumerate([0, None, 99, 5, 5])], lines)
    h = spark.createDataFrame([(0, 7, *[None] * 4, dt.date(2016, 2, 3), None, None, True, picked), (5, *[None] * 10)], headers)
    versions = spark.createDataFrame([(7, 70), (7, 71), (None, 72)], "customer_id long, customer_key long")
    by_month = FA.fact_by_month(l, h, versions)
    cols = list(FA.FACT_COLUMNS)
    assert spark_rows(by_month, cols) == spark_rows(FA.fact_sales_order_line(l, h, versions), cols)
    got = sorted((r.sales_order_line_key, r.sales_order_key, r.customer_key, r.order_month) for r in by_month.collect())
    month = dt.date(2016, 2, 1)
    assert got[:2] == [(0, 0, 70, month), (0, 0, 71, month)]
    assert got[2:] == [(1, 0, -1, None), (2, 99, -1, None), (3, 5, -1, None), (4, 5, -1, None)]


def test_payloads_are_parsed_a_few_at_a_time():
    seen = []

    def read(texts):
        seen.append(len(texts))
        return texts

    texts = pa.array([str(i) for i in range(3 * K.PARSED_ROWS + 1)])
    assert K._in_slices(texts, read, pa.string()).equals(texts)
    assert seen == [K.PARSED_ROWS] * 3 + [1]
    assert K._in_slices(texts[:0], read, pa.string()).equals(texts[:0])


def test_audit_results_send_no_texts_through_the_driver(spark, sf):
    assert "Broadcast" not in _plan(X.audit_results(*X._inputs(spark, sf)))


def test_whole_rows_are_merged_with_one_version(spark, sf):
    lines = read_table(spark, sf, "order_lines")
    whole = latest_whole_rows(lines, "order_line_id", "last_edited_when")
    assert spark_rows(whole, lines.columns) == spark_rows(order_lines_latest(lines), lines.columns)
    assert "max_by" not in _plan(whole)
