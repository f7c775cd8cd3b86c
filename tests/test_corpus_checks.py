"""Audit checks against plain-Python versions of the same rules, on the whole test corpus and
on small rows built here (odd rows included)."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import checks as K
from ledgerloom.plans import corpus as C
from ledgerloom.plans import fixes as X
from ledgerloom.session import work_folder
from ledgerloom.sources.schemas import SOURCE_FILES
from ledgerloom.sources.tables import read_table


def _route(path: str):
    if path.endswith(".sql"):
        return "sql"
    if path.endswith(".json"):
        return "json"
    if path.endswith(".py") and "Python_Scripts" in path:
        return "python"
    return None


def _decode(b: bytes):
    try:
        t = b.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if t.startswith("﻿"):
        t = t[1:]
    return t.replace("\r\n", "\n")


@pytest.fixture(scope="module")
def current(sf):
    df = pd.read_parquet(f"{sf}/source_files.parquet")
    return df[df.snapshot == "current"]


@pytest.fixture(scope="module")
def outputs(sf):
    return pd.read_parquet(f"{sf}/tool_outputs.parquet")


def test_scan_files_decodes_like_python(spark, sf, current):
    got = {r.path: (r.language, r.content, r.status) for r in C.load_scan_files(spark, sf).collect()}
    assert len(got) == len(current)
    for path, content in zip(current.path, current.content):
        text = _decode(bytes(content))
        assert got[path] == (_route(path), text, "ok" if text is not None else "undecodable")


def test_json_pattern_findings_match_python_re(spark, sf, current):
    comma = re.compile(K.MISSING_COMMA_PATTERN)
    colon = re.compile(K.MISSING_COLON_PATTERN)
    expected = []
    for path, content in zip(current.path, current.content):
        text = _decode(bytes(content))
        if _route(path) != "json" or text is None:
            continue
        hits = [(K.MISSING_COMMA, m.start()) for m in comma.finditer(text)] + [(K.MISSING_COLON, m.start()) for m in colon.finditer(text)]
        expected += [(path, i + 1, rule, pos) for i, (rule, pos) in enumerate(hits)]
    got = [(r.path, r.seq, r.rule, r.position) for r in K.load_json_pattern_findings(spark, sf).collect()]
    assert sorted(got) == sorted(expected)
    assert expected, "the corpus should hold planted JSON faults"


def test_json_quarantine_matches_json_loads(spark, sf, current):
    expected = {}
    for path, content in zip(current.path, current.content):
        if _route(path) != "json":
            continue
        text = _decode(bytes(content))
        try:
            json.loads(text)
            ok = True
        except (ValueError, TypeError):
            ok = False
        expected[path] = ok
    got = {r.path: (r.valid, r.rule) for r in K.load_json_quarantine(spark, sf).collect()}
    assert {p: v for p, (v, _) in got.items()} == expected
    assert all((rule is None) == valid for valid, rule in got.values())
    assert set(expected.values()) == {True, False}


def _latest(outputs, tool):
    o = outputs[outputs.tool == tool].sort_values("received_at").drop_duplicates("path", keep="last")
    return dict(zip(o.path, o.payload))


def _parse(payload):
    try:
        v = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, list) else None


def test_ingest_sql_findings_flatten_like_python(spark, sf, outputs):
    expected = []
    for path, payload in _latest(outputs, K.SQL_LINTER).items():
        results = _parse(payload) or []
        seq = 0
        for r in results:
            if not isinstance(r, dict) or not isinstance(r.get("violations"), list):
                continue
            for v in r["violations"]:
                if not isinstance(v, dict):
                    continue
                seq += 1
                ln, col = v.get("start_line_no"), v.get("start_line_pos")
                expected.append((path, seq, ln if isinstance(ln, int) else None, col if isinstance(col, int) else None, v.get("description")))
    got = [tuple(r) for r in K.load_ingest_sql_findings(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_ingest_python_findings_flatten_like_python(spark, sf, outputs):
    expected = []
    for path, payload in _latest(outputs, K.PYTHON_LINTER).items():
        entries = [e for e in (_parse(payload) or []) if isinstance(e, dict)]
        for i, e in enumerate(entries):
            def num(k):
                return e.get(k) if isinstance(e.get(k), int) else None
            expected.append((path, i + 1, e.get("type"), num("line"), num("column"), e.get("message"), e.get("symbol")))
    got = [tuple(r) for r in K.load_ingest_python_findings(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_extract_fixes_take_first_tagged_block(spark, sf, current, outputs):
    latest = _latest(outputs, K.FIX_MODEL)
    got = {r.path: (r.fixed, r.status) for r in X.load_extract_fixes(spark, sf).collect()}
    for path in current.path:
        lang = _route(path)
        if lang is None:
            continue
        resp = latest.get(path)
        if resp is None:
            exp = (None, "no_response")
        else:
            m = re.search("```" + lang + "\n(.*?)```", resp.replace("\r\n", "\n"), re.S)
            if m is None:
                exp = (None, "no_block")
            else:
                fixed = m.group(1).strip(" \t\n\r\f\v")
                exp = (fixed + "\n" if lang == "sql" else fixed, "fixed")
        assert got[path] == exp, path


# Made-up files for the test: a SQL model with planted style faults, a clean one, JSON with a
# missing comma, single quotes and a trailing comma, a byte-order mark with CRLF, and bytes
# that are not UTF-8.
ODD_FILES = [
    ("/r/a/models/bad.sql", "select a ,b\n\t, c as date\nfrom t  where x=1   \n"),
    ("/r/a/models/clean.sql", "SELECT\n    a,\n    b\nFROM t;\n"),
    ("/r/a/Json_Scripts/bad.json", '{\n  "a": 1\n  "b": \'x\',\n  "c": [1, 2,],\n}'),
    ("/r/a/Json_Scripts/ok.json", "﻿{\r\n  \"a\": NaN\r\n}\r\n"),
    ("/r/a/Python_Scripts/x.py", "import os, sys\ndef loadData():\n   return 1; print(2)\n"),
    ("/r/a/other/x.py", "x = 1\n"),
    ("/r/a/models/BAD.SQL", "select 1"),
]


@pytest.fixture(scope="module")
def odd(spark):
    import datetime as dt

    rows = [(p, "current", dt.datetime(2024, 1, 1), len(t.encode()), bytearray(t.encode("utf-8"))) for p, t in ODD_FILES]
    rows.append(("/r/a/models/latin.sql", "current", dt.datetime(2024, 1, 1), 3, bytearray(b"\xe9t\xe9")))
    return spark.createDataFrame(rows, SOURCE_FILES)


def test_odd_files_route_and_decode(odd):
    files = {r.path: r for r in C.scan_files(odd).collect()}
    assert files["/r/a/other/x.py"].language is None
    assert files["/r/a/models/BAD.SQL"].language is None
    assert files["/r/a/models/latin.sql"].status == "undecodable" and files["/r/a/models/latin.sql"].content is None
    assert files["/r/a/Json_Scripts/ok.json"].content == '{\n  "a": NaN\n}\n'


def test_style_rules_fire_on_planted_faults_and_spare_clean_text(odd):
    files = C.routed_files(odd)
    sql = {(r.path, r.rule) for r in K.sql_style_findings(files).collect()}
    bad = {rule for p, rule in sql if p.endswith("bad.sql")}
    assert {"trailing_whitespace", "tab", "keyword_alias", "leading_comma", "missing_semicolon", "multiple_spaces"} <= bad
    assert not any(p.endswith("clean.sql") for p, _ in sql)
    py = {r.rule for r in K.python_style_findings(files).collect()}
    assert {"multiple_imports", "function_name", "indentation", "multiple_statements"} <= py


def test_json_verdicts_and_repair(odd):
    files = C.routed_files(odd)
    verdict = {r.path: r.valid for r in K.json_quarantine(files).collect()}
    assert verdict == {"/r/a/Json_Scripts/bad.json": False, "/r/a/Json_Scripts/ok.json": True}
    repaired = {r.path: (r.repaired, r.status) for r in X.repair_json(files).collect()}
    text, status = repaired["/r/a/Json_Scripts/bad.json"]
    assert status == "repaired" and json.loads(text) == {"a": 1, "b": "x", "c": [1, 2]}


def test_normalize_is_idempotent_and_removes_fixable_faults(spark, odd):
    files = C.routed_files(odd)
    once = X.normalize_sources(files)
    again = X.normalize_sources(once.select("path", "language", once.fixed.alias("content"), F.lit("ok").alias("status")))
    first = {r.path: r.fixed for r in once.collect()}
    second = {r.path: r.fixed for r in again.collect()}
    assert first == second
    rechecked = X.recheck_fixes(files, once.select("path", "fixed"))
    after = {(r.path, r.rule): r.after for r in rechecked.collect()}
    for rule in ("trailing_whitespace", "tab", "leading_comma", "missing_semicolon"):
        assert after.get(("/r/a/models/bad.sql", rule), 0) == 0


def test_reports_cover_every_routed_file(spark, sf):
    reports = X.load_render_reports(spark, sf)
    routed = C.load_route_files(spark, sf)
    assert reports.count() == routed.count()
    clean_json = [r.report for r in reports.collect() if r.language == "json" and r.findings == 0]
    assert all(r == X.NO_JSON_ERRORS for r in clean_json)


def test_write_results_overwrites_same_paths_and_keeps_others(spark, sf):
    files = C.routed_files(read_table(spark, sf, "source_files"))
    tools = read_table(spark, sf, "tool_outputs")
    out = work_folder(spark, "test-results")
    results = X.audit_results(files, tools)
    first = X.write_results(results, out)
    n = first.count()
    some = results.limit(5)
    again = X.write_results(some.withColumn("status", F.lit("rerun")), out)
    rows = again.collect()
    assert len(rows) == n
    assert sum(r.status == "rerun" for r in rows) == 5
    assert len({r.path for r in rows}) == n


def test_audit_resume_finishes_without_doubling(spark, sf):
    files = C.routed_files(read_table(spark, sf, "source_files"))
    tools = read_table(spark, sf, "tool_outputs")
    out = work_folder(spark, "test-resume")
    quarter = files.count() // 4
    partial = X.code_audit_resume(files, tools, out, group_files=quarter, stop_after=1).count()
    final = X.code_audit_resume(files, tools, out, group_files=2 * quarter)
    paths = [r.path for r in final.collect()]
    assert 0 < partial < len(paths)
    assert len(paths) == len(set(paths)) == files.count()
    at_once = {tuple(r) for r in X.audit_results(files, tools).select("path", "language", "status").collect()}
    assert {tuple(r) for r in final.collect()} == at_once
    summary = {(r.language, r.status): r.files for r in X.audit_summary(final).collect()}
    assert sum(summary.values()) == files.count()


def test_json_quarantine_writes_two_outputs(spark, odd):
    base = work_folder(spark, "test-json-split")
    K.write_json_quarantine(C.routed_files(odd), f"{base}/valid", f"{base}/quarantine")
    valid = [r.path for r in spark.read.parquet(f"{base}/valid").collect()]
    bad = spark.read.parquet(f"{base}/quarantine").collect()
    assert valid == ["/r/a/Json_Scripts/ok.json"]
    assert [(r.path, r.rule) for r in bad] == [("/r/a/Json_Scripts/bad.json", K.JSON_DECODING_ERROR)]
