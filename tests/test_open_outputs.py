"""Queries without a fixed expected answer: brute-force versions, round trips
and properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerloom.plans import analytics as A
from ledgerloom.plans import checks as K
from ledgerloom.plans import corpus as C
from ledgerloom.plans import fixes as X
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table


def test_forecast_matches_numpy_fit(spark, sf):
    monthly = A.monthly_gross(A.current_lines(spark, sf, require_date=True)).toPandas().dropna(subset=["month"])
    monthly = monthly.sort_values("month")
    months = pd.to_datetime(monthly["month"])
    t = (months.dt.year - 2000) * 12 + months.dt.month - 1
    y = monthly["gross_amount"].astype(float).to_numpy()
    b = np.cov(t, y, bias=True)[0, 1] / np.var(t)
    a = y.mean() - b * t.mean()
    ratio = pd.Series(y / (a + b * t.to_numpy())).groupby(months.dt.month.to_numpy()).mean()
    last = months.max()
    expected = {}
    for h in (1, 2, 3):
        m = last + pd.DateOffset(months=h)
        tt = t.max() + h
        expected[m.date()] = max((a + b * tt) * ratio.get(m.month, 1.0), 0.0)
    got = {r.month: r.forecast_gross_amount for r in A.load_monthly_sales_forecast(spark, sf).collect()}
    assert set(got) == set(expected)
    for m, v in expected.items():
        assert abs(got[m] - v) <= 1e-6 * max(1.0, abs(v))


def test_generated_responses_round_trip_through_extraction(spark, sf):
    files = C.routed_files(read_table(spark, sf, "source_files"))
    tools = read_table(spark, sf, "tool_outputs")
    requests = X.fix_requests(files, X.render_reports(files, K.all_findings(files, tools)))
    responses = X.model_fix_generation(requests, batch_rows=7)
    assert responses.count() == requests.count() > 0
    fixed = X.extract_fixes(files.join(requests.select("path"), "path", "left_semi"), responses.drop("request_id"))
    rows = {r.path: r for r in fixed.collect()}
    content = {r.path: r.content for r in files.collect()}
    for path, r in rows.items():
        assert r.status == "fixed"
        cleaned = "\n".join(line.rstrip() for line in content[path].split("\n")).strip(" \t\n\r\f\v")
        assert r.fixed == (cleaned + "\n" if r.language == "sql" else cleaned)


def test_report_formats(spark):
    # Made-up findings for the test, one file per language plus a clean JSON file.
    files = spark.createDataFrame(
        [("a.sql", "sql", "ok"), ("b.py", "python", "ok"), ("c.json", "json", "ok"), ("d.json", "json", "ok")],
        "path string, language string, status string",
    )
    findings = spark.createDataFrame(
        [
            ("a.sql", "sql", 1, "LT01", None, 3, 7, None, "Trailing whitespace."),
            ("a.sql", "sql", 2, "CV06", None, None, None, None, None),
            ("b.py", "python", 1, "invalid-name", "convention", 4, 1, None, "Bad name"),
            ("c.json", "json", 1, "Possible missing comma", None, None, None, 12, None),
            ("c.json", "json", 2, "JSON decoding error", None, None, None, None, "Expecting ','"),
        ],
        "path string, language string, seq int, rule string, severity string, line int, column int, position bigint, message string",
    )
    got = {r.path: r.report for r in X.render_reports(files, findings).collect()}
    assert got["a.sql"] == "Linting Results:\n  - Line 3, Column 7: Trailing whitespace.\n  - Line N/A, Column N/A: N/A\n"
    assert got["b.py"] == "Linting Results:\n  - Convention issue at Line 4, Column 1: Bad name (symbol: invalid-name)\n"
    assert got["c.json"] == "Linting Results:\n - Possible missing comma at position 12\n - JSON decoding error: Expecting ','\n"
    assert got["d.json"] == "No linting errors found."


def test_changed_run_checks_only_added_and_modified(spark, sf):
    source = read_table(spark, sf, "source_files")
    tools = read_table(spark, sf, "tool_outputs")
    out = work_folder(spark, "test-changed")
    run = {r.path: r for r in X.code_audit_changed_run(source, tools, out).collect()}
    changes = {r.path: r for r in C.changed_files(source).collect()}
    assert set(run) == set(changes)
    written = {r.path for r in X.read_results(spark, out).collect()}
    assert written == {p for p, r in changes.items() if r.check}
    for path, r in run.items():
        if r.change == "deleted":
            assert r.outcome == "deleted"
        else:
            assert r.outcome in ("fixed", "no_block", "no_response", "undecodable")


def test_fix_until_clean_never_adds_findings(spark, sf):
    files = C.routed_files(read_table(spark, sf, "source_files"))
    rows = X.fix_until_clean(files, max_rounds=3).collect()
    assert rows
    assert all(r.findings_after <= r.findings_before and 0 <= r.rounds <= 3 for r in rows)
    assert any(r.findings_after < r.findings_before for r in rows)
    again = X.fix_until_clean(
        spark.createDataFrame([(r.path, r.language, r.fixed, "ok") for r in rows], "path string, language string, content string, status string"),
        max_rounds=1,
    ).collect()
    assert all(r.findings_after == r.findings_before for r in again)
