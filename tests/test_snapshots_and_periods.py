"""Build order of models, findings between snapshots and membership timelines, on built rows."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans.checks import findings_since_last_snapshot
from ledgerloom.plans.memberships import membership_timeline
from ledgerloom.plans.model_order import model_build_order, model_references

FILE = "path string, language string, content string, status string"


def test_build_order_of_models(spark):
    # Made-up models for the test; the loop and what needs it have no stage.
    texts = {
        "/a/b/c/base.sql": "select 1",
        "/a/b/c/x/mid.sql": "select * from {{ref( 'base' )}} join {{ ref(\"base\") }} join {{ ref('gone') }}",
        "/a/b/c/x/top.sql": "-- {{ ref\n('mid') }}\nselect * from {{ ref('base') }}",
        "/a/b/c/loop.sql": "{{ ref('pool') }}",
        "/a/b/c/pool.sql": "{{ ref('loop') }} {{ ref('base') }}",
        "/a/b/c/after.sql": "{{ ref('pool') }}",
        "/a/b/c/self.sql": "{{ ref('self') }}",
        "/a/b/c/x/y/base.sql": None,
        "/a/b/c/x/z/only.sql": "{{ ref('BASE') }}",
        "alone.sql": "{{ ref('base') }}",
    }
    files = spark.createDataFrame([(p, "sql", t, "ok" if t else "undecodable") for p, t in texts.items()], FILE)
    got = {(r.repository, r.model): (r.references, r.missing, r.stage) for r in model_build_order(model_references(files)).collect()}
    assert got == {
        ("/a/b/c", "base"): (0, 0, 1),
        ("/a/b/c", "loop"): (1, 0, None),
        ("/a/b/c", "pool"): (2, 0, None),
        ("/a/b/c", "after"): (1, 0, None),
        ("/a/b/c", "self"): (1, 0, None),
        ("/a/b/c", "mid"): (2, 1, 2),
        ("/a/b/c", "top"): (2, 0, 3),
        ("/a/b/c", "only"): (1, 1, 1),
        ("", "alone"): (1, 1, 1),
    }


def test_findings_between_snapshots(spark):
    # Made-up files for the test.
    old = [("a.sql", "sql", "select 1 \n;", "ok"), ("b.sql", "sql", "select 1\t;", "ok"), ("c.json", "json", "{", "ok"), ("d.json", "json", None, "undecodable")]
    new = [("a.sql", "sql", "select 1 \n;", "ok"), ("b.sql", "sql", "select 1;", "ok"), ("d.json", "json", "{}", "ok"), ("e.json", "json", "[", "ok")]
    old, new = spark.createDataFrame(old, FILE), spark.createDataFrame(new, FILE)
    got = {(r.path, r.rule, r.change, r.previous, r.current) for r in findings_since_last_snapshot(old, new).collect()}
    assert got == {
        ("b.sql", "tab", "modified", 1, 0),
        ("c.json", "JSON decoding error", "deleted", 1, 0),
        ("d.json", "JSON decoding error", "modified", 1, 0),
        ("e.json", "JSON decoding error", "added", 0, 1),
    }
    swap = {"added": "deleted", "deleted": "added"}
    back = {(r.path, r.rule, swap.get(r.change, r.change), r.current, r.previous) for r in findings_since_last_snapshot(new, old).collect()}
    assert back == got


def test_membership_timeline(spark):
    def day(n: int) -> dt.date:
        return dt.date(2020, 1, n)

    rows = [
        (1, "gold", None, None), (1, "red", day(5), day(9)), (1, "red", day(5), day(9)), (1, "blue", day(7), day(8)), (1, "red", day(10), day(11)),
        (2, None, day(1), day(2)), (2, None, day(3), day(4)), (2, "x", day(9), day(6)), (2, "x", day(8), day(8)), (None, "x", None, None),
        (3, "a", day(1), day(3)), (3, "b", day(1), day(3)), (3, "a", day(1), day(5)),
    ]
    schema = "customer_id long, membership string, begin_effective_date date, end_effective_date date"
    found = membership_timeline(spark.createDataFrame(rows, schema))
    got = {tuple(r) for r in found.collect()}
    assert got == {
        (1, "gold", None, day(4)), (1, "red", day(5), day(6)), (1, "blue", day(7), day(8)), (1, "red", day(9), day(11)), (1, "gold", day(12), None),
        (2, None, day(1), day(4)), (2, "x", day(8), day(8)), (3, "a", day(1), day(5)),
    }
    again = membership_timeline(found.toDF("customer_id", "membership", "begin_effective_date", "end_effective_date"))
    assert {tuple(r) for r in again.collect()} == got
    assert membership_timeline(spark.createDataFrame([], schema)).count() == 0
