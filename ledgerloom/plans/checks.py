"""Checks over decoded files and outside linter outputs, all producing one findings shape.

Findings: ``path, language, seq, rule, severity, line, column, position, message``; ``seq``
numbers one file's findings in source order. The JSON checks and the text style rules run as
Spark expressions on each file row; outside linter outputs are flattened from their JSON
payloads. Only the JSON verdict needs Python (the stdlib parser, in Arrow batches), because no
Spark JSON reader has the exact accept/reject rules wanted (NaN accepted, trailing text and
single quotes rejected).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import OK
from ledgerloom.operators.versions import latest_version
from ledgerloom.plans.corpus import CURRENT, PREVIOUS, routed_files
from ledgerloom.session import cut_lineage, work_folder
from ledgerloom.sources.tables import read_table, write_partitioned

FINDING_COLUMNS = ("path", "language", "seq", "rule", "severity", "line", "column", "position", "message")

# JSON hints: a value followed by a key without a comma, and a one-word string followed by a key.
# \w and \s are Unicode classes (the (?U) flag).
MISSING_COMMA = "Possible missing comma"
MISSING_COLON = "Possible missing colon"
MISSING_COMMA_PATTERN = r'"\s*\w+\s*":\s*[^,\}\]]+\s*"\s*\w+\s*":'
MISSING_COLON_PATTERN = r'"\s*\w+\s*"\s*"\s*\w+\s*":'
JSON_DECODING_ERROR = "JSON decoding error"

SQL_LINTER = "sql_linter"
PYTHON_LINTER = "python_linter"
FIX_MODEL = "fix_model"

MAX_SQL_LINE = 135


def _typed_findings(df: DataFrame) -> DataFrame:
    """Cast a findings frame to the common column types and order."""
    types = {
        "seq": "int",
        "rule": "string",
        "severity": "string",
        "line": "int",
        "column": "int",
        "position": "bigint",
        "message": "string",
    }
    cols = []
    for c in FINDING_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c).cast(types[c]).alias(c) if c in types else F.col(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def decoded(files: DataFrame, language: str) -> DataFrame:
    """Files of one language that decoded, with their text."""
    return files.filter((F.col("language") == F.lit(language)) & (F.col("status") == F.lit(OK)))


# --- JSON ----------------------------------------------------------------------------------


def _match_steps(text: Column, order: int, rule: str, pattern: str) -> Column:
    """Per match, in order: how many code points lie between it and the match before, and its length.

    ``split`` and ``regexp_extract_all`` walk the same matcher, so match i follows piece i. Both
    arrays are computed once and paired, so the work grows with the text, not with its square.
    """
    p = "(?U)" + pattern
    steps = F.zip_with(
        F.split(text, p, -1),
        F.regexp_extract_all(text, F.lit(p), F.lit(0)),
        lambda piece, m: F.struct(F.lit(order).alias("order"), F.lit(rule).alias("rule"), F.length(piece).alias("gap"), F.length(m).alias("size")),
    )
    return F.filter(steps, lambda s: s["size"].isNotNull())  # the text behind the last match


def json_pattern_findings(files: DataFrame) -> DataFrame:
    """One finding per match of the missing-comma and missing-colon hints in JSON files.

    ``position`` is the 0-based code-point offset of the match; ``seq`` numbers a file's
    findings, comma hints first. Valid nested objects may fire: these are hints, and
    ``json_quarantine`` decides validity.
    """
    text = F.col("content")
    steps = F.concat(
        _match_steps(text, 0, MISSING_COMMA, MISSING_COMMA_PATTERN),
        _match_steps(text, 1, MISSING_COLON, MISSING_COLON_PATTERN),
    )
    found = decoded(files, "json").select("path", "language", F.posexplode(steps).alias("_i", "_s")).select("path", "language", "_i", "_s.*")
    so_far = Window.partitionBy("path", "order").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    return found.select(
        "path",
        "language",
        (F.col("_i") + 1).cast("int").alias("seq"),
        "rule",
        (F.sum(F.col("gap") + F.col("size")).over(so_far) - F.col("size")).cast("bigint").alias("position"),
    )


JSON_TOKEN = re.compile(
    r"""[ \t\n\r]*(?:(?P<string>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")"""
    r"""|(?P<other>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null|NaN|-?Infinity)|(?P<mark>[\[\]{},:]))"""
)


def nested_json_error(text: str) -> str | None:
    """First fault of a JSON text of any depth, or None; it keeps a stack instead of recursing."""
    at, stack, wanted = 0, [], "value"
    while at < len(text):
        m = JSON_TOKEN.match(text, at)
        if not m:
            break
        kind, token = m.lastgroup, m[m.lastgroup]
        if token in ("[", "{") and "value" in wanted:
            stack.append(token)
            wanted = "value or ]" if token == "[" else "key or }"
        elif token in ("]", "}") and (f"or {token}" in wanted or wanted == "end" and stack and stack[-1] + token in ("[]", "{}")):
            stack.pop()
            wanted = "end"
        elif token == "," and wanted == "end" and stack:
            wanted = "value" if stack[-1] == "[" else "key"
        elif token == ":" and wanted == ":":
            wanted = "value"
        elif kind == "string" and "key" in wanted:
            wanted = ":"
        elif kind != "mark" and "value" in wanted:
            wanted = "end"
        else:
            break
        at = m.end()
    if wanted == "end" and not stack and not text[at:].strip(" \t\n\r"):
        return None
    return f"unexpected text at char {at}"


#: Texts that are parsed at a time. Parsed JSON takes many times the memory of its text.
PARSED_ROWS = 64


def _in_slices(texts: pa.Array, read: Callable[[list[str | None]], list], kind: pa.DataType) -> pa.Array:
    """Results of ``read`` for an Arrow batch of texts, of which few are held as Python objects at a time."""
    parts = [pa.array(read(texts.slice(i, PARSED_ROWS).to_pylist()), kind) for i in range(0, len(texts), PARSED_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


VERDICT = pa.struct([("valid", pa.bool_()), ("message", pa.string())])


def _json_verdicts(texts: list[str | None]) -> list[dict]:
    valid, message = [], []
    for t in texts:
        if t is None:
            valid.append(False)
            message.append("file is not valid UTF-8")
            continue
        try:
            json.loads(t, parse_int=str)  # numbers of any length
        except ValueError as e:
            valid.append(False)
            message.append(str(e))
        except RecursionError:
            message.append(nested_json_error(t))
            valid.append(message[-1] is None)
        else:
            valid.append(True)
            message.append(None)
    return [{"valid": v, "message": m} for v, m in zip(valid, message)]


def _json_verdict_batch(texts: pa.Array) -> pa.Array:
    return _in_slices(texts, _json_verdicts, VERDICT)


def json_verdict(text: Column) -> Column:
    """(valid, message) of each text by the standard-library JSON parser, in Arrow batches."""
    return F.arrow_udf(_json_verdict_batch, "struct<valid: boolean, message: string>")(text)


def json_quarantine(files: DataFrame) -> DataFrame:
    """Each JSON file with its verdict: valid, or the first decoding error as the reason.

    Valid means the whole text is one JSON value with only whitespace around it (NaN and
    Infinity accepted, repeated keys allowed). Undecodable and empty files are invalid.
    """
    f = files.filter(F.col("language") == F.lit("json"))
    v = f.select("path", json_verdict(F.col("content")).alias("_v"))
    return v.select(
        "path",
        F.col("_v.valid").alias("valid"),
        F.when(~F.col("_v.valid"), F.lit(JSON_DECODING_ERROR)).alias("rule"),
        F.col("_v.message").alias("message"),
    )


def write_json_quarantine(files: DataFrame, valid_out: str, quarantine_out: str) -> None:
    """Write valid JSON files and quarantined ones (with their reason) to two new outputs.

    Existing outputs are never replaced: the write fails if either folder exists.
    """
    verdicts = json_quarantine(files)
    joined = files.filter(F.col("language") == F.lit("json")).select("path", "content").join(verdicts, "path")
    joined.persist()
    try:
        joined.filter("valid").select("path", "content").write.mode("errorifexists").parquet(valid_out)
        joined.filter(~F.col("valid")).select("path", "content", "rule", "message").write.mode("errorifexists").parquet(quarantine_out)
    finally:
        joined.unpersist()


# --- text style rules ----------------------------------------------------------------------


def _numbered_lines(files: DataFrame) -> DataFrame:
    """One row per line: path, language, line (1-based), text, next line's text."""
    lines = F.split(F.col("content"), "\n", -1)
    following = F.concat(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), F.array(F.lit(None).cast("string")))
    z = files.select("path", "language", F.posexplode(F.arrays_zip(lines.alias("text"), following.alias("next"))).alias("_i", "_z"))
    return z.select("path", "language", (F.col("_i") + 1).alias("line"), F.col("_z.text").alias("text"), F.col("_z.next").alias("next"))


def _rule_hits(lines: DataFrame, rules: list[tuple[str, Column, Column, str]], severity: str) -> DataFrame:
    """Evaluate (rule, condition, column, message) on every line in one pass."""
    hits = F.filter(
        F.array(*[
            F.when(cond, F.struct(F.lit(k).alias("k"), F.lit(rule).alias("rule"), col.cast("int").alias("column"), F.lit(msg).alias("message")))
            for k, (rule, cond, col, msg) in enumerate(rules)
        ]),
        lambda h: h.isNotNull(),
    )
    return lines.select("path", "language", "line", F.explode(hits).alias("_h")).select(
        "path",
        "language",
        "line",
        F.col("_h.k").alias("_k"),
        F.col("_h.rule").alias("rule"),
        F.lit(severity).alias("severity"),
        F.col("_h.column").alias("column"),
        F.col("_h.message").alias("message"),
    )


def _number(df: DataFrame) -> DataFrame:
    """Number each file's findings by (line, rule order). One window per path: a file's
    findings are few, and no file can hold more than its own lines' worth."""
    w = Window.partitionBy("path").orderBy("line", "_k")
    return _typed_findings(df.withColumn("seq", F.row_number().over(w)).drop("_k"))


SQL_KEYWORDS = ("select", "from", "where", "join", "group", "order", "by", "with", "as", "on", "and", "or", "left", "inner", "union")


def _keyword_case_mixed(text: Column) -> Column:
    """A keyword written in mixed case (``Select``), or upper- and lower-case keywords on one line."""
    alt = "|".join(SQL_KEYWORDS)
    upper = text.rlike(r"\b(" + alt.upper() + r")\b")
    lower = text.rlike(r"\b(" + alt + r")\b")
    mixed = text.rlike(r"(?i)\b(" + alt + r")\b") & ~text.rlike(r"^[^A-Za-z]*$") & F.exists(
        F.regexp_extract_all(text, F.lit(r"(?i)\b(" + alt + r")\b"), F.lit(0)),
        lambda w: (w != F.upper(w)) & (w != F.lower(w)),
    )
    return (upper & lower) | mixed


def sql_style_findings(files: DataFrame, max_line: int = MAX_SQL_LINE, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Text-level SQL style findings per line, without the rules in ``exclude``.

    Rules: leading blank line or whitespace; trailing whitespace; tabs; ``date``, ``quarter``
    or ``year`` used as an alias; no blank line after a CTE; a leading comma; ``*`` in a select
    list; lines over ``max_line`` characters; mixed keyword case; runs of spaces inside a line; and no
    final semicolon (reported on the last non-blank line).
    """
    f = decoded(files, "sql")
    lines = _numbered_lines(f)
    t = F.col("text")
    code = F.regexp_replace(t, r"--.*$", "")
    rules = [
        ("leading_whitespace", (F.col("line") == 1) & t.rlike(r"^\s"), F.lit(1), "File starts with whitespace."),
        ("trailing_whitespace", t.rlike(r"[ \t]+$"), F.length(F.regexp_replace(t, r"[ \t]+$", "")) + 1, "Trailing whitespace."),
        ("tab", t.contains("\t"), F.instr(t, "\t"), "Tab character used for spacing."),
        ("keyword_alias", code.rlike(r"(?i)\bas\s+(date|quarter|year)\b"), F.regexp_instr(code, F.lit(r"(?i)\bas\s+(date|quarter|year)\b")), "Keyword used as an alias."),
        (
            "cte_spacing",
            t.rlike(r"^\s*\)\s*,\s*$") & F.col("next").isNotNull() & ~F.col("next").rlike(r"^\s*$"),
            F.lit(1),
            "Expected a blank line after a CTE.",
        ),
        ("leading_comma", t.rlike(r"^\s*,"), F.instr(t, ","), "Comma at the start of a line."),
        (
            "select_star",
            code.rlike(r"(?i)(\bselect\s+(distinct\s+|all\s+)?\*|^\s*\*\s*,?\s*$|,\s*\*\s*(,|$)|\b\w+\.\*)"),
            F.greatest(F.instr(code, "*"), F.lit(1)),
            "Wildcard in a select list.",
        ),
        ("long_line", F.length(t) > max_line, F.lit(max_line + 1), f"Line is longer than {max_line} characters."),
        ("keyword_case", _keyword_case_mixed(code), F.lit(1), "Inconsistent keyword capitalisation."),
        ("multiple_spaces", code.rlike(r"\S {2,}\S"), F.regexp_instr(code, F.lit(r"\S {2,}\S")) + 1, "Several spaces inside a line."),
    ]
    hits = _rule_hits(lines, rules, "style")
    last = f.select(
        "path",
        "language",
        F.size(F.split(F.regexp_replace(F.col("content"), r"\s+$", ""), "\n", -1)).alias("line"),
        F.lit(len(rules)).alias("_k"),
        F.lit("missing_semicolon").alias("rule"),
        F.lit("style").alias("severity"),
        F.lit(None).cast("int").alias("column"),
        F.lit("Statement does not end with a semicolon.").alias("message"),
    ).filter(~F.regexp_replace(F.regexp_replace(F.col("content"), r"--[^\n]*", ""), r"\s+$", "").endswith(";") & (F.length(F.trim(F.col("content"))) > 0))
    return _number(hits.unionByName(last).filter(~F.col("rule").isin(*exclude)))


def python_style_findings(files: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Text-level Python style findings per line, without the rules in ``exclude``.

    Rules: several imports on one line; function name not snake_case; class name not
    PascalCase; indentation not a multiple of four spaces; several statements on one line
    (semicolons or a compound statement with its body on the same line); trailing
    whitespace; tabs.
    """
    f = decoded(files, "python")
    lines = _numbered_lines(f)
    t = F.col("text")
    code = F.regexp_replace(t, r"#.*$", "")
    indent = F.length(F.regexp_extract(t, r"^( *)", 1))
    fn = F.regexp_extract(t, r"^\s*(?:async\s+)?def\s+([A-Za-z_]\w*)", 1)
    cls = F.regexp_extract(t, r"^\s*class\s+([A-Za-z_]\w*)", 1)
    rules = [
        ("multiple_imports", t.rlike(r"^\s*import\s+[\w.]+(\s+as\s+\w+)?\s*,"), indent + 1, "Several imports on one line."),
        ("function_name", (fn != "") & ~fn.rlike(r"^_*[a-z][a-z0-9_]*$") & ~fn.rlike(r"^__\w+__$"), indent + 1, "Function name is not snake_case."),
        ("class_name", (cls != "") & ~cls.rlike(r"^_*[A-Z][A-Za-z0-9]*$"), indent + 1, "Class name is not PascalCase."),
        ("indentation", t.rlike(r"\S") & (indent % 4 != 0), F.lit(1), "Indentation is not a multiple of four spaces."),
        (
            "multiple_statements",
            code.rlike(r";\s*\S") | code.rlike(r"^\s*(if|elif|else|for|while|with|try|except|finally|def|class)\b[^#]*:[ \t]+[^\s#]"),
            indent + 1,
            "More than one statement on a line.",
        ),
        ("trailing_whitespace", t.rlike(r"[ \t]+$"), F.length(F.regexp_replace(t, r"[ \t]+$", "")) + 1, "Trailing whitespace."),
        ("tab", t.contains("\t"), F.instr(t, "\t"), "Tab character used for indentation or spacing."),
    ]
    return _number(_rule_hits(lines, [r for r in rules if r[0] not in exclude], "convention"))


def style_findings(files: DataFrame) -> DataFrame:
    """SQL and Python style findings together."""
    return sql_style_findings(files).unionByName(python_style_findings(files))


# --- outside linter outputs ----------------------------------------------------------------


def latest_outputs(tool_outputs: DataFrame, tool: str) -> DataFrame:
    """Per path, the newest output of one tool (redelivered copies collapse)."""
    t = tool_outputs.filter(F.col("tool") == F.lit(tool)).select("path", "received_at", "payload")
    return latest_version(t, "path", "received_at")


VIOLATION = "struct<start_line_no: int, start_line_pos: int, code: string, description: string>"
PYTHON_MESSAGE = "struct<type: string, line: int, column: int, message: string, symbol: string>"

#: What an entry of a linter's payload is: a finding, or the report line for what it is instead.
FINDING = "finding"
NO_VIOLATIONS = " - No violations found in this section.\n"
BAD_RESULT = " - Invalid result format.\n"
BAD_VIOLATION = "  - Invalid violation format.\n"
BAD_MESSAGE = "  - Invalid lint result format.\n"


ENTRIES = pa.list_(pa.struct([("kind", pa.string()), ("entry", pa.string())]))


def _sql_entries(results: list) -> list[tuple[str, object]]:
    out = []
    for result in results:
        if not isinstance(result, dict):
            out.append((BAD_RESULT, None))
        elif not isinstance(result.get("violations"), list) or not result["violations"]:
            out.append((NO_VIOLATIONS, None))
        else:
            out += [(FINDING, v) if isinstance(v, dict) else (BAD_VIOLATION, None) for v in result["violations"]]
    return out


def _python_entries(messages: list) -> list[tuple[str, object]]:
    return [(FINDING, m) if isinstance(m, dict) else (BAD_MESSAGE, None) for m in messages]


def linter_entries(tool_outputs: DataFrame, tool: str) -> DataFrame:
    """Per path the ``entries`` (kind, JSON text) of one linter's newest output, in payload order.

    Paths whose payload is NULL, no valid JSON or no array are left out, so that an empty array of
    entries always means a linter that found nothing. Where an object repeats a key, its last value counts.
    """
    flatten = _sql_entries if tool == SQL_LINTER else _python_entries

    def read(payloads: list[str | None]) -> list:
        out = []
        for payload in payloads:
            try:
                found = json.loads(payload, parse_constant=lambda _: None)
            except (TypeError, ValueError, RecursionError):
                found = None
            out.append([{"kind": k, "entry": None if e is None else json.dumps(e)} for k, e in flatten(found)] if isinstance(found, list) else None)
        return out

    def read_batch(payloads: pa.Array) -> pa.Array:
        return _in_slices(payloads, read, ENTRIES)

    entries = F.arrow_udf(read_batch, "array<struct<kind: string, entry: string>>")(F.col("payload"))
    return latest_outputs(tool_outputs, tool).select("path", entries.alias("entries")).filter(F.col("entries").isNotNull())


def _linter_findings(tool_outputs: DataFrame, tool: str, fields: str) -> DataFrame:
    """Path, ``seq`` from 1 and the parsed fields ``_f`` of every finding of one linter."""
    found = F.filter("entries", lambda e: e["kind"] == FINDING)
    parsed = F.transform(found, lambda e: F.from_json(e["entry"], fields))
    x = linter_entries(tool_outputs, tool).select("path", F.posexplode(parsed).alias("_i", "_f"))
    return x.select("path", (F.col("_i") + 1).cast("int").alias("seq"), "_f")


def linter_notes(tool_outputs: DataFrame) -> DataFrame:
    """Report lines for what the linters sent besides findings: malformed entries and results without violations.

    ``seq`` is the number of findings before the note, ``at`` its place among the linter's entries.
    """
    notes = []
    for tool in (SQL_LINTER, PYTHON_LINTER):
        x = linter_entries(tool_outputs, tool).select("path", "entries", F.posexplode("entries").alias("at", "_e")).filter(F.col("_e.kind") != FINDING)
        before = F.size(F.filter(F.slice("entries", F.lit(1), F.col("at")), lambda e: e["kind"] == FINDING))
        notes.append(x.select("path", before.alias("seq"), (F.col("at") + 1).alias("at"), F.col("_e.kind").alias("line")))
    return notes[0].unionByName(notes[1])


def ingest_sql_findings(tool_outputs: DataFrame, with_rule: bool = False) -> DataFrame:
    """One row per violation of the newest SQL linter output per path.

    Non-object entries, results without violations and unparseable payloads give no rows.
    ``seq`` follows payload order (result, then violation).
    """
    cols = [
        "path",
        "seq",
        F.col("_f.start_line_no").alias("line"),
        F.col("_f.start_line_pos").alias("column"),
        F.col("_f.description").alias("message"),
    ]
    if with_rule:
        cols.append(F.col("_f.code").alias("rule"))
    return _linter_findings(tool_outputs, SQL_LINTER, VIOLATION).select(*cols)


def ingest_python_findings(tool_outputs: DataFrame) -> DataFrame:
    """One row per message object of the newest Python linter output per path."""
    return _linter_findings(tool_outputs, PYTHON_LINTER, PYTHON_MESSAGE).select("path", "seq", "_f.*")


def unified_findings(files: DataFrame, tool_outputs: DataFrame) -> DataFrame:
    """Linter findings (SQL and Python) and the JSON checks in the common findings shape.

    SQL linter findings have language 'sql' and Python linter findings 'python', whatever the
    path, and come in this order; JSON files list pattern hints first and the decoding error last. ``seq`` renumbers
    each file's findings from 1 in that order.
    """
    sql = ingest_sql_findings(tool_outputs, with_rule=True).select(
        "path", F.lit("sql").alias("language"), F.lit(0).alias("_src"), F.col("seq").alias("_o"), "rule", F.lit(None).cast("string").alias("severity"),
        "line", "column", F.lit(None).cast("bigint").alias("position"), "message",
    )
    py = ingest_python_findings(tool_outputs).select(
        "path", F.lit("python").alias("language"), F.lit(1).alias("_src"), F.col("seq").alias("_o"), F.col("symbol").alias("rule"), F.col("type").alias("severity"),
        "line", "column", F.lit(None).cast("bigint").alias("position"), "message",
    )
    pat = json_pattern_findings(files).select(
        "path", "language", F.lit(2).alias("_src"), F.col("seq").alias("_o"), "rule", F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("column"), "position", F.lit(None).cast("string").alias("message"),
    )
    bad = json_quarantine(files).filter(~F.col("valid")).select(
        "path", F.lit("json").alias("language"), F.lit(3).alias("_src"), F.lit(1).alias("_o"), "rule", F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("column"), F.lit(None).cast("bigint").alias("position"), "message",
    )
    allf = sql.unionByName(py).unionByName(pat).unionByName(bad)
    w = Window.partitionBy("path").orderBy("_src", "_o")
    return _typed_findings(allf.withColumn("seq", F.row_number().over(w)))


def all_findings(files: DataFrame, tool_outputs: DataFrame) -> DataFrame:
    """Every finding of a file: outside linters and JSON checks first, then style rules."""
    u = unified_findings(files, tool_outputs).withColumn("_src", F.lit(0))
    s = style_findings(files).withColumn("_src", F.lit(1))
    w = Window.partitionBy("path").orderBy("_src", "seq")
    return _typed_findings(u.unionByName(s).withColumn("seq", F.row_number().over(w)))


def write_findings(findings: DataFrame, out: str) -> DataFrame:
    """Write findings to the new folder ``out``, partitioned by language, and read them back."""
    write_partitioned(findings, out, ["language"])
    return findings.sparkSession.read.schema(findings.schema).parquet(out).select(*findings.columns)


def rule_frequency(findings: DataFrame) -> DataFrame:
    """Findings and distinct files per (language, rule), the NULL rule included."""
    return findings.groupBy("language", "rule").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("path").alias("files")
    )


def top_offending_files(findings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` files with the most findings, ties broken by path; rank 1..n.

    ``language`` is that of most of a file's findings, on a tie the first by name.

    Counts are combined per path before the shuffle; the final top-n keeps only n rows per
    task (Spark's TakeOrderedAndProject), so no task sorts the whole table.
    """
    per_language = findings.groupBy("path", "language").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_language.groupBy("path").agg(
        F.min_by("language", F.struct(-F.col("n"), "language")).alias("language"), F.sum("n").alias("findings")
    )
    top = per_file.orderBy(F.col("findings").desc(), F.col("path").asc()).limit(n)
    w = Window.orderBy(F.col("findings").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "language", "findings")


def finding_counts(files: DataFrame) -> DataFrame:
    """Number of findings per path and rule of the checks that need nothing but the files."""
    found = [sql_style_findings(files), python_style_findings(files), json_pattern_findings(files), json_quarantine(files).filter(~F.col("valid"))]
    rules = found[0].select("path", "rule")
    for more in found[1:]:
        rules = rules.unionByName(more.select("path", "rule"))
    return rules.groupBy("path", "rule").agg(F.count("*").alias("n"))


def findings_since_last_snapshot(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Paths and rules whose number of findings differs between two snapshots of decoded files.

    ``change`` tells whether the file was added, deleted or modified; a missing file has 0 findings.
    Only files whose text differs are checked.
    """
    mark = F.sha2(F.coalesce("content", F.lit("")), 256)
    old = previous.select("path", "language", F.struct("status", mark.alias("mark")).alias("old"))
    new = current.select("path", F.col("language").alias("new_language"), F.struct("status", mark.alias("mark")).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted").otherwise("modified")
    both = old.join(new, "path", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    changed = cut_lineage(both.select("path", F.coalesce("new_language", "language").alias("language"), change.alias("change")))
    before, after = (finding_counts(files.join(changed.select("path"), "path", "left_semi")) for files in (previous, current))
    counts = before.withColumnRenamed("n", "previous").join(after.withColumnRenamed("n", "current"), ["path", "rule"], "full_outer")
    differ = counts.fillna(0, ["previous", "current"]).filter(F.col("previous") != F.col("current"))
    return differ.join(changed, "path").select("path", "language", "rule", "change", "previous", "current")


# --- loaders ---------------------------------------------------------------------------------


def _files(spark: SparkSession, root: str) -> DataFrame:
    return routed_files(read_table(spark, root, "source_files"))


def _findings(spark: SparkSession, root: str) -> DataFrame:
    return unified_findings(_files(spark, root), read_table(spark, root, "tool_outputs"))


def load_json_pattern_findings(spark: SparkSession, root: str) -> DataFrame:
    return json_pattern_findings(_files(spark, root)).select("path", "seq", "rule", "position")


def load_json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return json_quarantine(_files(spark, root))


def load_sql_style_findings(spark: SparkSession, root: str) -> DataFrame:
    return sql_style_findings(_files(spark, root))


def load_python_style_findings(spark: SparkSession, root: str) -> DataFrame:
    return python_style_findings(_files(spark, root))


def load_ingest_sql_findings(spark: SparkSession, root: str) -> DataFrame:
    return ingest_sql_findings(read_table(spark, root, "tool_outputs"))


def load_ingest_python_findings(spark: SparkSession, root: str) -> DataFrame:
    return ingest_python_findings(read_table(spark, root, "tool_outputs"))


def load_unified_findings(spark: SparkSession, root: str) -> DataFrame:
    return write_findings(_findings(spark, root), work_folder(spark, "findings"))


def load_findings_since_last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    source = read_table(spark, root, "source_files")
    return findings_since_last_snapshot(routed_files(source, PREVIOUS), routed_files(source, CURRENT))


def load_rule_frequency(spark: SparkSession, root: str) -> DataFrame:
    return rule_frequency(_findings(spark, root))


def load_top_offending_files(spark: SparkSession, root: str) -> DataFrame:
    return top_offending_files(_findings(spark, root))
