"""Checks and fixes on texts at their limits: many matches, deep nesting, lenient JSON, values in strings."""

from __future__ import annotations

import json
import time

from pyspark.sql import functions as F

from ledgerloom.plans import checks as K
from ledgerloom.plans import fixes as X
from ledgerloom.session import work_folder


def json_files(spark, texts: dict[str, str]):
    return spark.createDataFrame([(p, "json", t, "ok") for p, t in texts.items()], "path string, language string, content string, status string")


def test_hints_of_a_file_with_many_matches(spark):
    one = '"a": 1 "b": 2,\n'
    found = K.json_pattern_findings(json_files(spark, {"x.json": one * 10_000}))
    began = time.monotonic()
    rows = sorted((r.seq, r.position) for r in found.collect())
    assert time.monotonic() - began < 30
    assert rows == [(k + 1, k * len(one)) for k in range(10_000)]


def test_verdicts_of_deep_and_long_values(spark):
    deep = "[" * 200_000 + "1" + "]" * 200_000
    nested = '{"a": [' * 50_000 + '{"b": -1.5e3, "c": ["x\\n", NaN]}, {}, []' + "]}" * 50_000
    texts = {"deep": deep, "nested": nested, "digits": "9" * 5_000, "open": deep[:-1], "comma": deep.replace("1", "1,"), "tail": deep + "1", "key": nested.replace('"b":', '"b"')}
    got = {r.path: r.valid for r in K.json_quarantine(json_files(spark, texts)).collect()}
    assert got == {"deep": True, "nested": True, "digits": True, "open": False, "comma": False, "tail": False, "key": False}


def test_flat_and_deep_checks_agree():
    for text in ("", " ", "1", "[]", "[1,]", "{}", '{"a":1}', '{"a":1,}', '{"a"}', '{1:2}', "[1 2]", "[1]]", '"a\nb"', '"\\u12"', "01", "[-]", "{,}", "[,1]", '{"a":[{}]}', "nul", "[1}", '"a" ', ":"):
        try:
            json.loads(text)
            valid = True
        except ValueError:
            valid = False
        assert (K.nested_json_error(text) is None) == valid, text


def test_linter_payloads_are_read_strictly(spark):
    # made-up linter outputs
    good = '{"violations": [{"start_line_no": 3, "description": "x"}, "{\\"start_line_no\\": 4}", 5]}'
    payloads = {"good": f"[{good}, null, \"{{}}\"]", "single": "[{'violations': [{}]}]", "tail": f"[{good}] x", "text": json.dumps([good]), "none": None, "cut": f"[{good}"}
    rows = [(p, "sql_linter", t, 1) for p, t in payloads.items()]
    rows += [("good", "python_linter", '[{"line": 1, "type": "w"}, {"line": 2, "type": "e"}, "{}"]', 1)]
    tools = spark.createDataFrame(rows, "path string, tool string, payload string, received_at long").withColumn("received_at", F.timestamp_seconds("received_at"))
    assert [(r.path, r.line, r.message) for r in K.ingest_sql_findings(tools).collect()] == [("good", 3, "x")]
    findings = K.unified_findings(json_files(spark, {}), tools)
    assert [(r.seq, r.language, r.line) for r in findings.orderBy("seq").collect()] == [(1, "sql", 3), (2, "python", 1), (3, "python", 2)]
    assert [(r.rank, r.path, r.language, r.findings) for r in K.top_offending_files(findings).collect()] == [(1, "good", "python", 3)]


def test_fixes_leave_values_alone(spark):
    # made-up sources
    texts = {
        "pattern": '{"p": "[a-z,]", "b": 1,}',
        "quotes": "{\"msg\": \"say 'hi'\", 'b': 1,}",
        "comma": '{"a": "x,\\n}"\n "b": [1, 2,]\n}\n',
    }
    repaired = {r.path: r.repaired for r in X.repair_json(json_files(spark, texts)).collect()}
    assert {k: json.loads(v) for k, v in repaired.items()} == {
        "pattern": {"p": "[a-z,]", "b": 1},
        "quotes": {"msg": "say 'hi'", "b": 1},
        "comma": {"a": "x,\n}", "b": [1, 2]},
    }
    sql = {"SELECT 1\n-- done": "SELECT 1\n-- done\n;\n", "SELECT 1;\n-- a\n-- b": "SELECT 1;\n-- a\n-- b\n", "\t\tSELECT 'a\tb'": "SELECT 'a\tb';\n"}
    once = spark.createDataFrame([(t,) for t in sql], "t string").select("t", X.normalize_sql(F.col("t")).alias("once"))
    got = {r.t: (r.once, r.twice) for r in once.withColumn("twice", X.normalize_sql(F.col("once"))).collect()}
    assert got == {t: (fixed, fixed) for t, fixed in sql.items()}


def test_style_rules_can_be_left_out(spark):
    sql = spark.createDataFrame([("a.sql", "sql", "SELECT 1 ,  2\n, 3", "ok")], "path string, language string, content string, status string")
    assert {r.rule for r in K.sql_style_findings(sql, max_line=10).collect()} == {"long_line", "multiple_spaces", "leading_comma", "missing_semicolon"}
    assert {r.rule for r in K.sql_style_findings(sql, exclude=("multiple_spaces", "missing_semicolon")).collect()} == {"leading_comma"}


def test_an_unfinished_write_hides_no_result(spark):
    out = work_folder(spark, "test-results")
    # made-up results
    rows = spark.createDataFrame([(f"p{k}", "sql", "r", None, "fixed") for k in range(20)], "path string, language string, report string, fixed string, status string")
    assert X.write_results(rows, out, buckets=2).count() == 20
    stopped = rows.limit(1).withColumns({"path_bucket": F.lit(0), "version": F.lit(2)})
    stopped.write.mode("append").partitionBy("language", "path_bucket", "version").parquet(out)
    assert X.read_results(spark, out).count() == 20
    assert X.write_results(rows.limit(3).withColumn("status", F.lit("again")), out, buckets=2).where("status = 'again'").count() == 3
    assert X.read_results(spark, out).count() == 20
