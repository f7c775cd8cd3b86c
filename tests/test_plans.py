"""Plan shape: built-in expressions only where expected, no all-pairs joins, pushed-down scans."""

from __future__ import annotations

import os
import re

from ledgerloom.plans import analytics as A
from ledgerloom.plans import checks as K
from ledgerloom.plans import corpus as C
from ledgerloom.plans import dimensions as D
from ledgerloom.plans import facts as FA
from ledgerloom.sources.tables import read_file_tree


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_warehouse_plans_stay_in_the_jvm_and_join_no_pairs(spark, sf):
    for df in (FA.load_fact_sales_order_line(spark, sf), A.load_customer_monthly_spend(spark, sf), D.load_dim_customer(spark, sf)):
        plan = _plan(df)
        assert not re.search("ArrowEvalPython|BatchEvalPython|MapInPandas", plan)
        assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_only_the_json_verdict_uses_python(spark, sf):
    assert "ArrowEvalPython" in _plan(K.load_json_quarantine(spark, sf))
    assert "ArrowEvalPython" not in _plan(K.load_sql_style_findings(spark, sf))


def test_scans_read_only_needed_columns_and_push_filters(spark, sf):
    plan = _plan(C.load_route_files(spark, sf))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,current)]" in plan
    scan = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "content" not in scan


def test_file_tree_reader_gives_corpus_rows(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tree")
    # Made-up files for the test.
    os.makedirs(root / "Python_Scripts")
    (root / "Python_Scripts" / "a.py").write_bytes(b"x = 1\r\n")
    (root / "b.sql").write_bytes(b"select 1;\n")
    rows = {r.path.rsplit("/", 1)[-1]: r for r in C.scan_files(read_file_tree(spark, str(root))).collect()}
    assert rows["a.py"].language == "python" and rows["a.py"].content == "x = 1\n"
    assert rows["b.sql"].language == "sql"


def test_results_do_not_depend_on_partition_count(spark, sf):
    from conftest import spark_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        rank = A.load_global_percent_rank(spark, sf)
        snap = FA.load_dim_customer_attribute(spark, sf)
        results.append((spark_rows(rank, rank.columns), spark_rows(snap, snap.columns)))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
