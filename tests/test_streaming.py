"""Streaming jobs: final tables equal the batch queries, restarts do not double rows, and a
late old version never replaces a newer one."""

from __future__ import annotations

import datetime as dt
import decimal

from conftest import spark_rows

from ledgerloom.plans import analytics as A
from ledgerloom.plans import checks as K
from ledgerloom.plans import facts as FA
from ledgerloom.plans import staging as S
from ledgerloom.session import work_folder
from ledgerloom.sources.schemas import ORDER_LINES
from ledgerloom.streaming import upserts as U


def test_stream_upsert_equals_batch_and_restart_is_idempotent(spark, sf):
    out = work_folder(spark, "test-stream-lines")
    cols = list(U.LINE_COLUMNS)
    first = spark_rows(U.upsert_order_lines(spark, sf, out), cols)
    assert first == spark_rows(S.load_order_lines_latest(spark, sf), cols)
    again = spark_rows(U.upsert_order_lines(spark, sf, out), cols)
    assert again == first


def test_stream_aggregates_equal_batch(spark, sf):
    daily = U.daily_sales_stream(spark, sf, work_folder(spark, "test-daily"))
    lines = A.current_lines(spark, sf, require_date=True)
    batch_daily = lines.groupBy("order_date").agg(
        A.F.count(A.F.lit(1)).alias("lines"), A.F.sum("gross").cast("decimal(38,2)").alias("gross_amount")
    )
    cols = ["order_date", "lines", "gross_amount"]
    assert spark_rows(daily, cols) == spark_rows(batch_daily, cols)
    cm = U.customer_month_totals_stream(spark, sf, work_folder(spark, "test-cm"))
    cols = ["customer_id", "month", "gross_amount", "orders"]
    assert spark_rows(cm, cols) == spark_rows(A.load_customer_monthly_spend(spark, sf), cols)


def test_stream_fact_and_linter_findings_equal_batch(spark, sf):
    fact = U.fact_stream(spark, sf, work_folder(spark, "test-fact"))
    cols = list(FA.POINT_IN_TIME_COLUMNS)
    assert spark_rows(fact, cols) == spark_rows(FA.load_fact_sales_order_line_point_in_time(spark, sf), cols)
    found = U.linter_findings_stream(spark, sf, work_folder(spark, "test-linters"))
    cols = ["path", "seq", "line", "column", "message"]
    sql = spark_rows(found.filter("language = 'sql'"), cols)
    assert sql == spark_rows(K.load_ingest_sql_findings(spark, sf), cols)


def test_late_old_version_does_not_replace_newer(spark):
    # Made-up order line versions for the test: the newer version arrives in the first file,
    # an older version of the same line arrives later in a second file.
    root = work_folder(spark, "test-late")
    t0 = dt.datetime(2016, 1, 1)
    newer = (1, 10, 5, 1, "item", 3, decimal.Decimal("2.00"), decimal.Decimal("15.000"), None, t0 + dt.timedelta(days=2))
    older = (1, 10, 5, 1, "item", 9, decimal.Decimal("2.00"), decimal.Decimal("15.000"), None, t0)
    other = (2, 10, 6, 1, "item", 1, decimal.Decimal("1.00"), decimal.Decimal("15.000"), None, t0)
    spark.createDataFrame([newer], ORDER_LINES).coalesce(1).write.parquet(f"{root}/order_lines.parquet/part=1")
    out = work_folder(spark, "test-late-out")
    U.upsert_order_lines(spark, root, out)
    spark.createDataFrame([older, other], ORDER_LINES).coalesce(1).write.parquet(f"{root}/order_lines.parquet/part=2")
    rows = {r.order_line_id: r.quantity for r in U.upsert_order_lines(spark, root, out).collect()}
    assert rows == {1: 3, 2: 1}


def test_multi_batch_aggregates_equal_batch(spark, sf):
    # The order lines are split into four files in an order unrelated to edit time, so later
    # versions of a line can arrive before earlier ones.
    root = work_folder(spark, "test-multi")
    lines = spark.read.schema(ORDER_LINES).parquet(f"{sf}/order_lines.parquet")
    lines.repartition(4, "order_line_id", "last_edited_when").write.parquet(f"{root}/order_lines.parquet")
    spark.read.parquet(f"{sf}/sales_orders.parquet").write.parquet(f"{root}/sales_orders.parquet")
    daily = U.daily_sales_stream(spark, root, work_folder(spark, "test-multi-daily"), files_per_batch=1)
    batch = A.current_lines(spark, root, require_date=True).groupBy("order_date").agg(
        A.F.count(A.F.lit(1)).alias("lines"), A.F.sum("gross").cast("decimal(38,2)").alias("gross_amount")
    )
    cols = ["order_date", "lines", "gross_amount"]
    assert spark_rows(daily, cols) == spark_rows(batch, cols)
    cm = U.customer_month_totals_stream(spark, root, work_folder(spark, "test-multi-cm"), files_per_batch=1)
    cols = ["customer_id", "month", "gross_amount", "orders"]
    assert spark_rows(cm, cols) == spark_rows(A.load_customer_monthly_spend(spark, root), cols)


def test_many_batches_with_folds_equal_batch(spark, sf):
    root = work_folder(spark, "test-many")
    # versions of one line lie in different files
    lines = spark.read.parquet(f"{sf}/order_lines.parquet")
    lines.repartition(5, "last_edited_when").write.parquet(f"{root}/order_lines.parquet")
    spark.read.parquet(f"{sf}/sales_orders.parquet").write.parquet(f"{root}/sales_orders.parquet")
    cols = list(U.LINE_COLUMNS)
    out = work_folder(spark, "test-many-lines")
    assert spark_rows(U.upsert_order_lines(spark, root, out, files_per_batch=1, fold_every=2), cols) == spark_rows(S.load_order_lines_latest(spark, sf), cols)
    assert sorted(U._folds(spark, out)) == [1, 3]
    months = U.customer_month_totals_stream(spark, root, work_folder(spark, "test-many-months"), files_per_batch=1, fold_every=2)
    cols = ["customer_id", "month", "gross_amount", "orders"]
    assert spark_rows(months, cols) == spark_rows(A.load_customer_monthly_spend(spark, sf), cols)


def test_batches_of_a_run_do_not_grow_with_the_table(spark, sf):
    root = work_folder(spark, "test-batches")
    lines = spark.read.schema(ORDER_LINES).parquet(f"{sf}/order_lines.parquet").limit(200)
    lines.repartition(5 * U.FILES_PER_BATCH, "order_line_id").write.parquet(f"{root}/order_lines.parquet")
    out = work_folder(spark, "test-batches-out")
    cols = list(U.LINE_COLUMNS)
    assert spark_rows(U.upsert_order_lines(spark, root, out), cols) == spark_rows(S.load_order_lines_latest(spark, root), cols)
    assert U.read_log(spark, out, U.LOG).select("batch_id").distinct().count() <= U.RUN_BATCHES


def test_replaced_lines_move_between_orders_and_empty_groups_vanish(spark):
    # Made-up sales for the test: a later version moves line 1 to another customer's order on another day.
    root, out = work_folder(spark, "test-moved"), work_folder(spark, "test-moved-out")
    t0, day = dt.datetime(2016, 1, 1), dt.date(2016, 1, 1)
    headers = [(order, customer, day + dt.timedelta(days=order), t0) for order, customer in ((1, 7), (2, 8))]
    spark.createDataFrame(headers, "order_id long, customer_id long, order_date date, last_edited_when timestamp").write.parquet(f"{root}/sales_orders.parquet")

    def run(line, order, quantity, price, days):
        row = (line, order, 5, 1, "item", quantity, price, decimal.Decimal("15.000"), None, t0 + dt.timedelta(days=days))
        spark.createDataFrame([row], ORDER_LINES).coalesce(1).write.mode("append").parquet(f"{root}/order_lines.parquet")
        return {tuple(r) for r in U.customer_month_totals_stream(spark, root, out).collect()}

    month, price = dt.date(2016, 1, 1), decimal.Decimal("2.00")
    assert run(1, 1, 3, price, 0) == {(7, month, decimal.Decimal("6.00"), 1)}
    assert run(1, 2, 4, price, 1) == {(8, month, decimal.Decimal("8.00"), 1)}
    assert run(1, 1, 9, price, 0) == {(8, month, decimal.Decimal("8.00"), 1)}
    assert run(1, 2, 4, None, 2) == {(8, month, None, 1)}


def test_batch_logs_only_lines_that_it_changes_with_what_they_replace(spark):
    # Made-up sales for the test: line 1 is corrected once, then its old version is delivered again.
    root, out = work_folder(spark, "test-changed"), work_folder(spark, "test-changed-out")
    t0 = dt.datetime(2016, 1, 1)
    spark.createDataFrame([(1, 7, t0.date(), t0)], "order_id long, customer_id long, order_date date, last_edited_when timestamp").write.parquet(f"{root}/sales_orders.parquet")
    for quantity, days in ((3, 0), (4, 1), (3, 0)):
        row = (1, 1, 5, 1, "item", quantity, decimal.Decimal("2.00"), decimal.Decimal("15.000"), None, t0 + dt.timedelta(days=days))
        spark.createDataFrame([row], ORDER_LINES).coalesce(1).write.mode("append").parquet(f"{root}/order_lines.parquet")
        U.customer_month_totals_stream(spark, root, out)
    log = U.read_log(spark, out, U.LOG).select("batch_id", "gross", "before.gross").collect()
    assert sorted(map(tuple, log)) == [(0, decimal.Decimal("6.00"), None), (1, decimal.Decimal("8.00"), decimal.Decimal("6.00"))]
