"""Chain walks against plain-Python walks, and approximate reports against exact answers."""

from __future__ import annotations

import pandas as pd
import pytest

from ledgerloom.operators.chains import follow_links
from ledgerloom.plans import analytics as A


def _walk(links: dict, start, stop_on_self: bool, end_status: str):
    chain = [start]
    last = start
    while True:
        nxt = links[last]
        if nxt is None or pd.isna(nxt):
            return last, len(chain) - 1, end_status
        nxt = int(nxt)
        if stop_on_self and nxt == last:
            return last, len(chain) - 1, "root"
        if nxt not in links:
            return last, len(chain) - 1, "dangling"
        if nxt in chain:
            return last, len(chain) - 1, "cycle"
        chain.append(nxt)
        last = nxt


def test_long_chains_cycles_and_what_leads_into_them(spark):
    links = {i: i + 1 for i in range(100)} | {100: None}  # one long chain
    links |= {200 + i: 200 + (i + 1) % 7 for i in range(7)} | {300: 301, 301: 204, 302: 302, 303: 302}  # cycles and tails
    links |= {400: 999, 401: 400}  # 999 is no id
    rows = spark.createDataFrame(list(links.items()), "id long, next long")
    for stop_on_self in (True, False):
        got = {r.id: (r.last, r.hops, r.status) for r in follow_links(rows, stop_on_self).collect()}
        assert got == {i: _walk(links, i, stop_on_self, "end") for i in links}


@pytest.fixture(scope="module")
def exact_monthly(spark, sf):
    return {r.month: r for r in A.load_customer_monthly_spend(spark, sf).groupBy("month").count().collect()}


def test_approx_distinct_customers_within_five_percent(spark, sf, exact_monthly):
    got = {r.month: r.customers_estimate for r in A.load_approx_distinct_customers_by_month(spark, sf).collect()}
    assert set(got) == set(exact_monthly)
    for m, r in exact_monthly.items():
        assert abs(got[m] - r["count"]) <= 0.05 * r["count"]


def test_approx_quantiles_and_segments_within_bounds(spark, sf):
    exact = [r for r in A.load_global_percent_rank(spark, sf).collect()]
    amounts = sorted(float(r.gross_amount) for r in exact if r.gross_amount is not None)
    n = len(amounts)
    for r in A.load_approx_lifetime_quantiles(spark, sf).collect():
        rank = sum(1 for a in amounts if a <= r.threshold)
        assert abs(rank / n - r.quantile) <= 0.01 + 1.0 / n
    seg = {r.customer_id: r.segment for r in A.load_approx_lifetime_segments(spark, sf).collect()}
    assert set(seg) == {r.customer_id for r in exact}
    for r in exact:
        p = r.percent_rank
        true = "High" if 0.8 < p < 1 else ("Low" if p <= 0.5 else "Medium")
        near = min(abs(p - 0.5), abs(p - 0.8), abs(p - 1.0)) <= 0.01
        assert seg[r.customer_id] == true or near


def test_approx_top_items_bounds(spark, sf):
    lines = A.order_lines_latest(A.read_table(spark, sf, "order_lines")).toPandas()
    q = lines.dropna(subset=["quantity"])
    total = q.quantity.sum()
    per = q.dropna(subset=["stock_item_id"]).groupby("stock_item_id").quantity.sum()
    got = {r.stock_item_id: r.quantity_estimate for r in A.load_approx_top_items_by_quantity(spark, sf).collect()}
    for item, qty in per.items():
        if qty > 0.02 * total:
            assert item in got
        if qty < 0.005 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - per[item]) <= 0.005 * total
