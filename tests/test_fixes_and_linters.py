"""Mechanical fixes around strings and comments, linter payloads with faults, and partitioned writes.

All sources and linter outputs are made up for the tests.
"""

import glob
import json

from pyspark.sql import functions as F

from ledgerloom.plans import checks as K
from ledgerloom.plans import corpus as C
from ledgerloom.plans import fixes as X
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table, write_partitioned


def files_of(spark, texts):
    rows = [(path, path.rpartition(".")[2].replace("py", "python"), text, "ok") for path, text in texts.items()]
    return spark.createDataFrame(rows, "path string, language string, content string, status string")


def data_files(folder):
    return glob.glob(folder.removeprefix("file:") + "/*.parquet")


def outputs_of(spark, rows):
    table = spark.createDataFrame([(p, tool, t, n) for n, (p, tool, t) in enumerate(rows)], "path string, tool string, payload string, n long")
    return table.select("path", "tool", "payload", F.timestamp_seconds("n").alias("received_at"))


SOURCES = {
    # a comma must not become part of the comment before it
    "comma.sql": ("SELECT a -- first\n, b\n", "SELECT a, -- first\nb;\n"),
    "lines.sql": ("SELECT a\n  -- one\n\n  # two --\n  , b -- c  \nFROM t;", "SELECT a,\n  -- one\n\n  # two --\n  b -- c\nFROM t;\n"),
    "block.sql": ("SELECT a /* x\n, y  \n*/\n, b", "SELECT a /* x\n, y  \n*/,\nb;\n"),
    "quoted.sql": ("SELECT 'x  \n, y', \"--  \n, z\", `a;  \n`  \n, 'it''s', r'\\'  \n, '", None),
    "values.sql": ("SELECT 'x  \n, y'  \n, \"\"\"a\n\t,  \"b\"  \n\"\"\"\n", "SELECT 'x  \n, y',\n\"\"\"a\n\t,  \"b\"  \n\"\"\";\n"),
    "open.sql": ("SELECT 1  \n, 'never closed  \n, x  ", "SELECT 1,\n'never closed  \n, x  "),
    "private.sql": ("SELECT '',  \n, 2", "SELECT '', ,\n2;\n"),
    "cte.sql": ("\n WITH a AS (SELECT 1\n)\n, b AS (SELECT 2)\nSELECT 1", "WITH a AS (SELECT 1\n),\n\nb AS (SELECT 2)\nSELECT 1;\n"),
    "text.py": ('x = """a  \n  b  \n"""  \ny = \'#\'  # it\'s  \n\n\n', 'x = """a  \n  b  \n"""\ny = \'#\'  # it\'s\n'),
    "broken.py": ("x = 'open  \ny = 1  \n", "x = 'open  \ny = 1\n"),
}


def test_fixes_leave_strings_alone_and_commas_out_of_comments(spark):
    once = X.normalize_sources(files_of(spark, {p: t for p, (t, _) in SOURCES.items()}))
    fixed = {r.path: r.fixed for r in once.collect()}
    twice = {r.path: (r.fixed, r.changed) for r in X.normalize_sources(files_of(spark, fixed)).collect()}
    assert {p: fixed[p] for p, (_, wanted) in SOURCES.items() if wanted} == {p: wanted for p, (_, wanted) in SOURCES.items() if wanted}
    assert twice == {p: (t, False) for p, t in fixed.items()}


def test_repeated_fixes_keep_working_sql(spark):
    found = X.fix_until_clean(files_of(spark, {"a.sql": "select a -- first\n, b  \nfrom t"})).first()
    assert (found.fixed, found.findings_after) == ("select a, -- first\nb\nfrom t;\n", 0)


def test_every_valid_payload_is_read(spark):
    deep = '{"start_line_no": 2, "start_line_no": 3, "description": NaN, "extra": ' + "[" * 200 + "]" * 200 + "}"
    tools = outputs_of(spark, [("a.sql", K.SQL_LINTER, f'[{{"violations": [], "violations": [{deep}]}}]'), ("b", K.PYTHON_LINTER, '[{"line": 1, "line": 5, "type": "x"}]')])
    assert [tuple(r) for r in K.ingest_sql_findings(tools).collect()] == [("a.sql", 1, 3, None, None)]
    assert [(r.seq, r.type, r.line) for r in K.ingest_python_findings(tools).collect()] == [(1, "x", 5)]


def test_reports_show_malformed_entries_in_place(spark):
    results = [{"violations": [{"start_line_no": 1, "start_line_pos": 2, "description": "d"}, 7]}, "text", {"violations": []}, {"violations": [{}]}]
    tools = outputs_of(spark, [("a.sql", K.SQL_LINTER, json.dumps(results)), ("b.sql", K.SQL_LINTER, "[{}]"), ("c.sql", K.SQL_LINTER, "[]"), ("d.py", K.PYTHON_LINTER, "[1]")])
    files = files_of(spark, {"a.sql": "", "b.sql": "", "c.sql": "", "d.py": ""})
    got = {r.path: (r.findings, r.report) for r in X.render_reports(files, K.unified_findings(files, tools), K.linter_notes(tools)).collect()}
    assert got == {
        "a.sql": (2, "Linting Results:\n  - Line 1, Column 2: d\n" + K.BAD_VIOLATION + K.BAD_RESULT + K.NO_VIOLATIONS + "  - Line N/A, Column N/A: N/A\n"),
        "b.sql": (0, "Linting Results:\n" + K.NO_VIOLATIONS),
        "c.sql": (0, "Linting Results:\nNo linting results found.\n"),
        "d.py": (0, "Linting Results:\n" + K.BAD_MESSAGE),
    }


def test_recheck_counts_outside_findings_on_both_sides(spark):
    def found(*codes):
        return json.dumps([{"violations": [{"code": c} for c in codes]}])

    paths = ["better.sql", "clean.sql", "never.sql", "unread.sql", "unfixed.sql"]
    before = outputs_of(spark, [(p, K.SQL_LINTER, found("L1", "L1", None)) for p in paths])
    after = outputs_of(spark, [("better.sql", K.SQL_LINTER, found("L1", "L2")), ("clean.sql", K.SQL_LINTER, "[]"), ("unread.sql", K.SQL_LINTER, "[{"), ("unfixed.sql", K.SQL_LINTER, "[]")])
    fixes = spark.createDataFrame([(p, None if p == "unfixed.sql" else "SELECT 1;\n") for p in paths], "path string, fixed string")
    rows = X.recheck_fixes(files_of(spark, dict.fromkeys(paths, "SELECT 1")), fixes, before, after)
    got = {(r.path, r.rule): (r.before, r.after) for r in rows.where("source = 'linter'").collect()}
    assert got == {
        ("better.sql", "L1"): (2, 1), ("better.sql", "L2"): (0, 1), ("better.sql", None): (1, 0),
        ("clean.sql", "L1"): (2, 0), ("clean.sql", None): (1, 0),
        ("never.sql", "L1"): (2, None), ("never.sql", None): (1, None),
        ("unread.sql", "L1"): (2, None), ("unread.sql", None): (1, None),
    }
    assert {(r.path, r.rule, r.before, r.after) for r in rows.where("source = 'checks'").collect()} == {(p, "missing_semicolon", 1, 0) for p in paths[:-1]}


def test_recheck_matches_the_payloads_of_the_test_tables(spark, sf):
    rows = X.load_recheck_fixes(spark, sf).where("source = 'linter'").toPandas()
    fixed = {r.path for r in X.load_extract_fixes(spark, sf).where("status = 'fixed'").collect()}
    decoded = {r.path for r in C.load_scan_files(spark, sf).where("status = 'ok'").collect()}
    again = K.linter_entries(read_table(spark, sf, "recheck_outputs"), K.SQL_LINTER).select("path").toPandas().path
    sql = rows[rows.language == "sql"]
    assert set(sql.path) <= fixed & decoded and len(sql)
    assert set(sql[sql.after.notna()].path) == set(sql.path) & set(again)
    assert sql.after.isna().any() and (sql.after < sql.before).any()


def test_number_of_files_follows_the_rows(spark):
    rows = spark.range(0, 24_000, 1, 12).selectExpr("id", "id % 6 as part")
    small = work_folder(spark, "small")
    write_partitioned(rows, small, ["part"])
    assert len(data_files(small + "/part=*")) == 6
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, large = spark.conf.get(size), work_folder(spark, "large")
    spark.conf.set(size, "20k")
    try:
        write_partitioned(rows.withColumn("part", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("part"))), large, ["part"])
    finally:
        spark.conf.set(size, before)
    assert len(data_files(large + "/part=0")) > 1  # nine tenths of the rows
    assert spark.read.parquet(large).count() == 24_000


def test_findings_are_written_by_language(spark, sf):
    assert {r.language for r in K.load_unified_findings(spark, sf).select("language").distinct().collect()} == {"sql", "python", "json"}


def test_a_stopped_audit_keeps_half_of_its_files_by_default(spark, sf):
    files, tools = C.routed_files(read_table(spark, sf, "source_files")), read_table(spark, sf, "tool_outputs")
    out = work_folder(spark, "test-resume-default")
    kept = {r.path for r in X.code_audit_resume(files, tools, out, stop_after=X.GROUPS // 2).collect()}
    first = set(data_files(out))
    assert 0.3 < len(kept) / files.count() < 0.7
    paths = [r.path for r in X.code_audit_resume(files, tools, out).collect()]
    assert len(paths) == len(set(paths)) == files.count()
    assert first and first <= set(data_files(out))
