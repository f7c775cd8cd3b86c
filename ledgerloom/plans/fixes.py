"""Reports, fix requests, fixes and the audit runs built on the checks.

The per-file loop of a lint-and-fix tool becomes joins keyed by path: findings are rendered
into one report per file, files with findings get a fix request, model responses (a table of
outputs, one per path) are reduced to a proposed fix, mechanical fixes run as regular
expressions, and every check runs again on the fixed text. Results are written per language,
keyed by full path, and an audit can stop and resume without doing any file twice.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import OK, UNDECODABLE, strip_whitespace
from ledgerloom.plans.checks import (
    FIX_MODEL,
    PYTHON_LINTER,
    SQL_LINTER,
    all_findings,
    ingest_python_findings,
    ingest_sql_findings,
    json_pattern_findings,
    json_quarantine,
    json_verdict,
    latest_outputs,
    linter_entries,
    linter_notes,
    style_findings,
)
from ledgerloom.plans.corpus import changed_files, routed_files
from ledgerloom.session import cut_lineage, work_folder
from ledgerloom.sources.tables import read_table, write_partitioned

# Report layout per language: header, finding line and the text for a clean file.
REPORT_HEADER = "Linting Results:\n"
NO_RESULTS = "No linting results found.\n"
NO_JSON_ERRORS = "No linting errors found."
UNDECODABLE_REPORT = "File could not be decoded as UTF-8.\n"

# Guidance sent with each fix request, per language.
GUIDANCE = {
    "sql": (
        "Fix the SQL model below so that it passes the listed checks. Keep its meaning. Use one space between "
        "keywords, no trailing spaces or tabs, a blank line between CTEs, trailing rather than leading commas, "
        "no keywords such as date, quarter or year as aliases, explicit column lists instead of *, and end the "
        "statement with a semicolon."
    ),
    "python": (
        "Fix the Python script below so that it passes the listed checks. Keep its behaviour. One import per "
        "line, snake_case functions, PascalCase classes, four-space indentation, one statement per line and no "
        "trailing whitespace."
    ),
    "json": (
        "Fix the JSON document below so that it parses. Keep every key and value. Add missing commas and colons, "
        "use double quotes and remove trailing commas."
    ),
}


def _na(c: Column, cap: bool = False) -> Column:
    """A field as text, or 'N/A' ('N/a' when capitalised) when missing."""
    return F.coalesce(c.cast("string"), F.lit("N/a" if cap else "N/A"))


def finding_line(language: Column) -> Column:
    """One report line per finding, in the format of the file's language."""
    sql = F.concat(F.lit("  - Line "), _na(F.col("line")), F.lit(", Column "), _na(F.col("column")), F.lit(": "), _na(F.col("message")), F.lit("\n"))
    py = F.concat(
        F.lit("  - "),
        _na(F.initcap(F.col("severity")), cap=True),
        F.lit(" issue at Line "),
        _na(F.col("line")),
        F.lit(", Column "),
        _na(F.col("column")),
        F.lit(": "),
        _na(F.col("message")),
        F.lit(" (symbol: "),
        _na(F.col("rule")),
        F.lit(")\n"),
    )
    js = F.when(
        F.col("message").isNotNull(), F.concat(F.lit(" - "), _na(F.col("rule")), F.lit(": "), F.col("message"), F.lit("\n"))
    ).otherwise(F.concat(F.lit(" - "), _na(F.col("rule")), F.lit(" at position "), _na(F.col("position")), F.lit("\n")))
    return F.when(language == "sql", sql).when(language == "python", py).otherwise(js)


def render_reports(files: DataFrame, findings: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """One report per routed file, clean files included: path, language, findings, report.

    ``notes`` (see ``linter_notes``) adds lines for malformed linter entries and for results without
    violations, at their places between the findings; they don't count as findings.

    Each file's findings are gathered by path (bounded by that file's size) and ordered by
    ``seq``; the file bodies never enter this shuffle.
    """
    lines = findings.select("path", "seq", F.lit(0).alias("at"), finding_line(F.col("language")).alias("line"))
    if notes is not None:
        lines = lines.unionByName(notes)
    per_file = lines.groupBy("path").agg(
        F.count_if(F.col("at") == 0).alias("findings"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", "at", "line"))), lambda s: s["line"]), "").alias("_body"),
    )
    f = files.select("path", "language", "status").join(per_file.hint("merge"), "path", "left")
    n = F.coalesce(F.col("findings"), F.lit(0)).cast("bigint")
    report = (
        F.when(F.col("status") != F.lit(OK), F.lit(UNDECODABLE_REPORT))
        .when((n == 0) & (F.col("language") == "json"), F.lit(NO_JSON_ERRORS))
        .when(F.col("_body").isNull(), F.concat(F.lit(REPORT_HEADER), F.lit(NO_RESULTS)))
        .otherwise(F.concat(F.lit(REPORT_HEADER), F.col("_body")))
    )
    return f.select("path", "language", n.alias("findings"), report.alias("report"))


def fix_requests(files: DataFrame, reports: DataFrame) -> DataFrame:
    """One request per decoded file with findings: its text, its report and guidance.

    ``request_id`` is the SHA-256 of the prompt, so equal prompts share an id and a response
    can be matched to its request without the path.
    """
    r = reports.filter(F.col("findings") > 0).select("path", "report")
    f = files.filter(F.col("status") == F.lit(OK)).select("path", "language", "content").join(r, "path")
    guidance = F.create_map(*[x for k, v in GUIDANCE.items() for x in (F.lit(k), F.lit(v))])
    prompt = F.concat(
        guidance[F.col("language")],
        F.lit("\n\nReport of the checks:\n"),
        F.col("report"),
        F.lit("\nFile "),
        F.col("path"),
        F.lit(":\n```"),
        F.col("language"),
        F.lit("\n"),
        F.col("content"),
        F.lit("\n```\n\nAnswer with the whole corrected file in one fenced code block tagged "),
        F.col("language"),
        F.lit("."),
    )
    return f.select("path", "language", F.sha2(prompt, 256).alias("request_id"), prompt.alias("prompt"))


def first_fenced_block(text: Column, language: Column) -> Column:
    """Text of the first block fenced by three backticks and the exact language tag, or NULL.

    The opening fence must be followed by a line break; the block ends lazily at the next
    three backticks.
    """
    out = None
    for tag in GUIDANCE:
        pattern = "(?s)```" + tag + "\n(.*?)```"
        block = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
        out = (F.when(language == tag, block)) if out is None else out.when(language == tag, block)
    return out


def extract_fixes(files: DataFrame, tool_outputs: DataFrame) -> DataFrame:
    """Proposed fix per routed file from the newest model response for its path.

    status: 'fixed' when a fenced block of the file's language exists (stripped; SQL ends
    with one line break), 'no_block' when the response has none, 'no_response' when there is
    no response or it is NULL.
    """
    resp = latest_outputs(tool_outputs, FIX_MODEL).select("path", F.regexp_replace(F.col("payload"), "\r\n", "\n").alias("_resp"))
    f = files.select("path", "language").join(resp.hint("merge"), "path", "left")
    block = first_fenced_block(F.col("_resp"), F.col("language"))
    stripped = strip_whitespace(block)
    fixed = F.when(F.col("language") == "sql", F.concat(stripped, F.lit("\n"))).otherwise(stripped)
    status = F.when(F.col("_resp").isNull(), F.lit("no_response")).when(block.isNull(), F.lit("no_block")).otherwise(F.lit("fixed"))
    return f.select("path", "language", fixed.alias("fixed"), status.alias("status"))


# --- mechanical fixes ------------------------------------------------------------------------


# Marks that stand for text that no rule may touch: a quoted text, a comment up to the end of its
# line, and a quote or comment that is never closed. They are private characters of Unicode.
QUOTED, COMMENT, UNCLOSED = "\ue000", "\ue001", "\ue002"

_QUOTES = r"""(?s)\x22{3}(?:[^\x22\\]++|\\.|\x22(?!\x22\x22))*+(?:\x22{3}|\z)|'{3}(?:[^'\\]++|\\.|'(?!''))*+(?:'{3}|\z)"""
# A text quoted once ends with its line in Python; in SQL it may go on.
SQL_PROTECTED = (
    _QUOTES + r"""|\x22(?:[^\x22\\]++|\\.)*+(?:\x22|\z)|'(?:[^'\\]++|\\.)*+(?:'|\z)|`[^`]*+(?:`|\z)"""
    r"""|--[^\n]*+|#[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/|\z)|[\ue000-\ue002]"""
)
PYTHON_PROTECTED = _QUOTES + r"""|\x22(?:[^\x22\\\n]++|\\.)*+\x22?|'(?:[^'\\\n]++|\\.)*+'?|#[^\n]*+|[\ue000-\ue002]"""
#: A quote or block comment with both of its ends.
CLOSED = r"""(?s)^(?:(\x22{3}|'{3}).*\1|(?!\x22{3}|'{3})([\x22'`]).*\2|/\*.*\*/|[\ue000-\ue002])$"""


def outside_quotes(text: Column, protected: str, fix: Callable[[Column], Column]) -> Column:
    """Apply ``fix`` to the code of ``text``, where marks stand for its quoted texts and comments.

    ``fix`` may move text past a mark but must keep all marks in order. Comments lose trailing blanks.
    """
    parts = F.regexp_extract_all(text, F.lit(protected), F.lit(0))

    def comment(p: Column) -> Column:
        return p.startswith("--") | p.startswith("#")

    mark = F.transform(parts, lambda p: F.when(comment(p), COMMENT).when(p.rlike(CLOSED), QUOTED).otherwise(UNCLOSED))
    code = F.split(text, protected, -1)
    joined = F.array_join(F.zip_with(code, mark, lambda c, m: F.concat(c, F.coalesce(m, F.lit("")))), "")
    kept = F.transform(parts, lambda p: F.when(comment(p), F.regexp_replace(p, r"[ \t]+$", "")).otherwise(p))
    fixed = F.split(fix(joined), f"[{QUOTED}{COMMENT}{UNCLOSED}]", -1)
    return F.array_join(F.zip_with(fixed, kept, lambda c, p: F.concat(c, F.coalesce(p, F.lit("")))), "")


def _normalize_sql_code(text: Column) -> Column:
    t = F.regexp_replace(text, r"(?m)(?:^|\G)\t", "    ")  # only as indentation
    t = F.regexp_replace(t, r"(?m)[ \t]+$", "")
    # A leading comma moves behind the last code before it, in front of any comments between them.
    t = F.regexp_replace(t, rf"([^\s,{COMMENT}{UNCLOSED}])((?:[ ]*+{COMMENT}?+\n)++[ ]*+),[ ]*+", "$1,$2")
    # A CTE's closing parenthesis and comma is followed by one blank line.
    t = F.regexp_replace(t, r"(?m)^(\s*\),)\n(?:[ ]*\n)*(?=[ ]*\S)", "$1\n\n")
    t = F.regexp_replace(t, r"^\s+", "")
    open_end = t.endswith(UNCLOSED)
    t = F.when(open_end, t).otherwise(F.regexp_replace(t, r"\s+$", ""))
    # behind a comment the semicolon needs a line of its own
    end = F.when(t.rlike(rf";[\s{COMMENT}]*$"), F.lit("\n")).when(t.endswith(COMMENT), F.lit("\n;\n")).otherwise(F.lit(";\n"))
    return F.when((F.length(t) == 0) | open_end, t).otherwise(F.concat(t, end))


def normalize_sql(text: Column) -> Column:
    """Mechanical SQL fixes: trailing whitespace, tabs, leading commas, CTE spacing, final ';'.

    Quoted texts stay as they are, and nothing moves into a comment. Behind a quote that is never
    closed nothing changes. Running the fix on its own output changes nothing.
    """
    return outside_quotes(text, SQL_PROTECTED, _normalize_sql_code)


def normalize_text(text: Column) -> Column:
    """Whitespace-only fixes for JSON: trailing whitespace and a single final newline."""
    t = F.regexp_replace(text, r"(?m)[ \t]+$", "")
    t = F.regexp_replace(t, r"\n+$", "")
    return F.when(F.length(t) == 0, t).otherwise(F.concat(t, F.lit("\n")))


def normalize_python(text: Column) -> Column:
    """Trailing whitespace and a single final newline, outside of strings.

    Indentation is never touched, since it carries meaning in Python.
    """
    return outside_quotes(text, PYTHON_PROTECTED, lambda code: F.when(code.endswith(UNCLOSED), code).otherwise(normalize_text(code)))


def normalize(language: Column, text: Column) -> Column:
    """The mechanical fix for a text of any language."""
    return F.when(language == "sql", normalize_sql(text)).when(language == "python", normalize_python(text)).otherwise(normalize_text(text))


def normalize_sources(files: DataFrame) -> DataFrame:
    """Mechanically fixed text of every decoded routed file: path, language, fixed, changed."""
    f = files.filter(F.col("status") == F.lit(OK))
    fixed = f.select("path", "language", "content", normalize(F.col("language"), F.col("content")).alias("fixed"))
    return fixed.select("path", "language", "fixed", (F.col("fixed") != F.col("content")).alias("changed"))


# Double-quoted strings, single-quoted ones without a double quote, and the text between them.
JSON_PARTS = r"""\x22(?:[^\x22\\\n]++|\\.)*+\x22|'[^'\x22\n]*+'|[^'\x22]++|['\x22]"""


def repair_json_text(text: Column) -> Column:
    """Regular-expression repairs for common JSON faults, none of which touches a string's value.

    Single-quoted strings become double-quoted (when they hold no double quote), a missing
    comma is added between a value and the next key on a new line, and trailing commas
    before a closing bracket are removed.
    """

    def repair(part: Column) -> Column:
        between = F.regexp_replace(part, r",(\s*[\}\]])", "$1")
        between = F.regexp_replace(between, r"(^|\d|true|false|null|\}|\])([ \t]*\n\s*)$", "$1,$2")
        single = F.concat(F.lit('"'), F.substring(part, F.lit(2), F.length(part) - 2), F.lit('"'))
        return F.when(part.startswith('"'), part).when(part.rlike("^'.*'$"), single).otherwise(between)

    parts = F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(0))
    return F.regexp_replace(F.array_join(F.transform(parts, repair), ""), r"^,|,(\s*)$", "$1")


def repair_json(files: DataFrame) -> DataFrame:
    """Repair quarantined JSON files and keep the repairs that then parse.

    Files that are already valid are left alone. Output: path, repaired (NULL when the
    repair did not parse), status 'repaired' or 'unrepaired'.
    """
    q = json_quarantine(files).filter(~F.col("valid")).select("path")
    f = files.filter(F.col("status") == F.lit(OK)).join(q, "path").select("path", repair_json_text(F.col("content")).alias("_r"))
    v = f.select("path", "_r", json_verdict(F.col("_r")).alias("_v"))
    ok = F.col("_v.valid")
    return v.select(
        "path",
        F.when(ok, F.col("_r")).alias("repaired"),
        F.when(ok, F.lit("repaired")).otherwise(F.lit("unrepaired")).alias("status"),
    )


# --- recheck ----------------------------------------------------------------------------------


def own_findings(files: DataFrame) -> DataFrame:
    """Findings of the checks that run here (style rules and JSON checks), per file and rule."""
    s = style_findings(files).select("path", "language", "rule")
    p = json_pattern_findings(files).select("path", "language", "rule")
    q = json_quarantine(files).filter(~F.col("valid")).select("path", F.lit("json").alias("language"), "rule")
    return s.unionByName(p).unionByName(q)


def _compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Findings (path, language, rule) before and after, counted side by side; a missing rule is a rule too."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    names = ["path", "language", "rule"]
    both = before.select(*names, one.alias("before"), none.alias("after")).unionByName(after.select(*names, none.alias("before"), one.alias("after")))
    return both.groupBy(*names).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def linter_rules(tool_outputs: DataFrame) -> DataFrame:
    """Path, language and rule of every finding of the outside linters."""
    sql = ingest_sql_findings(tool_outputs, with_rule=True).select("path", F.lit("sql").alias("language"), "rule")
    return sql.unionByName(ingest_python_findings(tool_outputs).select("path", F.lit("python").alias("language"), F.col("symbol").alias("rule")))


def recheck_fixes(
    files: DataFrame, fixes: DataFrame, tool_outputs: DataFrame | None = None, recheck_outputs: DataFrame | None = None
) -> DataFrame:
    """Run every check again on fixed text; compare finding counts per file and rule.

    ``fixes`` has path and fixed (NULL means no fix; such files are left out). Output: path,
    language, rule, before, after (0 when a rule no longer fires), and source: 'checks' for those that run here,
    'linter' for the outside linters. Their findings come from ``tool_outputs`` and, for the fixed text, from
    ``recheck_outputs``; where a linter never ran again, or its output can't be read, ``after`` is NULL.
    """
    fx = fixes.filter(F.col("fixed").isNotNull()).select("path", "fixed")
    base = files.filter(F.col("status") == F.lit(OK)).join(fx, "path")
    before = own_findings(base.select("path", "language", "content", "status"))
    after = own_findings(base.select("path", "language", F.col("fixed").alias("content"), "status"))
    own = _compare(before, after).withColumn("source", F.lit("checks"))
    if tool_outputs is None or recheck_outputs is None:
        return own
    paths = base.select("path")
    outside = _compare(*(linter_rules(t).join(paths, "path", "left_semi") for t in (tool_outputs, recheck_outputs)))
    again = [linter_entries(recheck_outputs, tool).select("path", F.lit(name).alias("language"), F.lit(True).alias("again")) for name, tool in (("sql", SQL_LINTER), ("python", PYTHON_LINTER))]
    outside = outside.join(again[0].unionByName(again[1]), ["path", "language"], "left").withColumn("after", F.when(F.col("again"), F.col("after")))
    return own.unionByName(outside.drop("again").withColumn("source", F.lit("linter")))


# --- results ------------------------------------------------------------------------------------

RESULT_COLUMNS = ("path", "language", "report", "fixed", "status")


def audit_results(files: DataFrame, tool_outputs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """One result row per routed file: report, proposed fix and status.

    Fix and status are those of ``extract_fixes``, for undecodable files too; ``outcomes`` tells
    such files apart. ``findings`` may be passed when they are already computed (see
    ``all_findings``).
    """
    if findings is None:
        findings = all_findings(files, tool_outputs)
    reports = render_reports(files, findings, linter_notes(tool_outputs))
    fixes = extract_fixes(files, tool_outputs)
    return reports.join(fixes.select("path", "fixed", "status").hint("merge"), "path").select(*RESULT_COLUMNS)


def outcomes(results: DataFrame, files: DataFrame) -> DataFrame:
    """Path, language and status of each result, with 'undecodable' where the file has no text."""
    bad = files.filter(F.col("status") == F.lit(UNDECODABLE)).select("path", F.col("status").alias("_bad"))
    return results.join(bad, "path", "left").select("path", "language", F.coalesce("_bad", "status").alias("status"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


#: Holds an entry for each version whose write was finished. Readers of ``out`` skip such names.
FINISHED = "_finished"


def read_results(spark: SparkSession, out: str) -> DataFrame:
    """The current result table in ``out``: for each (language, bucket) its newest finished version.

    What a stopped write left behind stays out of sight, and hides nothing.
    """
    t = spark.read.parquet(out).join(spark.read.parquet(f"{out}/{FINISHED}/*"), "version", "left_semi")
    newest = t.groupBy("language", "path_bucket").agg(F.max("version").alias("version"))
    return t.join(newest, ["language", "path_bucket", "version"], "left_semi")


def write_results(results: DataFrame, out: str, buckets: int = 256) -> DataFrame:
    """Write one result row per file into ``out``, partitioned by language, keyed by path.

    Rows for the same paths are replaced and all others kept, without deleting anything: rows
    are placed in path-hash buckets inside each language, and each run appends a new version
    of only the buckets that receive new rows (new rows plus the bucket's other current rows).
    Readers take each bucket's newest version (``read_results``). The merged rows are
    checkpointed first, so the write never reads the folder it appends to. Files follow the
    amount of data in each bucket. Returns the current table read back.
    """
    spark = results.sparkSession
    bucket = F.pmod(F.xxhash64("path"), F.lit(buckets)).cast("int").alias("path_bucket")
    new = results.select(*RESULT_COLUMNS, bucket)
    if _exists(spark, f"{out}/{FINISHED}"):
        old = read_results(spark, out)
        version = (spark.read.parquet(out).agg(F.max("version")).first()[0] or 0) + 1
        touched = new.select("language", "path_bucket").distinct()
        kept = old.join(touched, ["language", "path_bucket"], "left_semi").join(new.select("path"), "path", "left_anti")
        merged = cut_lineage(new.unionByName(kept.select(*new.columns)))
    else:
        version = 1
        merged = new
    write_partitioned(merged.withColumn("version", F.lit(version)), out, ["language", "path_bucket", "version"], "append")
    spark.range(1).select(F.lit(version).alias("version")).write.parquet(f"{out}/{FINISHED}/{version}")
    return read_results(spark, out).select(*RESULT_COLUMNS)


def audit_summary(results: DataFrame) -> DataFrame:
    """Files per (language, status) of an audit's results."""
    return results.groupBy("language", "status").agg(F.count(F.lit(1)).alias("files"))


def results_folder(spark: SparkSession, name: str) -> str:
    """A new folder for an audit's results inside the shared checkpoint folder."""
    return work_folder(spark, name)


# --- audit runs ---------------------------------------------------------------------------------


def code_audit_run(files: DataFrame, tool_outputs: DataFrame, out: str) -> DataFrame:
    """Full audit: check every routed file, report, extract fixes, recheck and write results.

    Returns per file: path, language, status, findings, findings_before and findings_after
    (own checks on the original and the fixed text; NULL when there is no fix). The findings
    are materialised once in the checkpoint folder and feed both the reports and the counts,
    so the checks (the JSON verdict among them) run once per file.
    """
    findings = cut_lineage(all_findings(files, tool_outputs))
    results = audit_results(files, tool_outputs, findings)
    written = write_results(results, out)
    fixes = written.select("path", "fixed", "status")
    rechecked = recheck_fixes(files, fixes)
    per_file = rechecked.groupBy("path").agg(F.sum("before").alias("findings_before"), F.sum("after").alias("findings_after"))
    counts = findings.groupBy("path").agg(F.count(F.lit(1)).alias("findings"))
    return (
        written.select("path", "language", "status")
        .join(counts, "path", "left")
        .join(per_file, "path", "left")
        .select("path", "language", "status", F.coalesce("findings", F.lit(0)).alias("findings"), "findings_before", "findings_after")
    )


def code_audit_changed_run(source_files: DataFrame, tool_outputs: DataFrame, out: str, full_check: str = "N") -> DataFrame:
    """Audit in changed mode: added and modified files are checked, deleted ones only listed.

    Results are written only for checked files; results of unchanged files stay as they are.
    Output: path, language, change, outcome ('deleted', an extract status or 'undecodable').
    """
    changes = changed_files(source_files, full_check)
    checked = changes.filter("check").select("path")
    files = routed_files(source_files).join(checked, "path", "left_semi")
    written = write_results(audit_results(files, tool_outputs), out)
    outcome = outcomes(written, files).join(checked, "path", "left_semi").select("path", F.col("status").alias("outcome"))
    j = changes.join(outcome, "path", "left")
    return j.select(
        "path", "language", "change", F.when(F.col("change") == "deleted", F.lit("deleted")).otherwise(F.col("outcome")).alias("outcome")
    )


#: An audit records its outcomes in this many writes at least, each of so many files at most, so
#: that a stop loses little of the work.
GROUPS = 8
GROUP_FILES = 50_000


def code_audit_resume(
    files: DataFrame, tool_outputs: DataFrame, out: str, group_files: int | None = None, stop_after: int | None = None
) -> DataFrame:
    """Run or restart an audit whose outcomes are recorded per file in ``out``.

    Files without a recorded outcome, and the tool outputs for them, are dealt once into groups in the shared
    checkpoint folder. Each group is then read alone, and its results are appended as one committed write.
    A stop loses at most the group in flight, and a restart skips every recorded file. There are ``GROUPS``
    groups, more where they would exceed ``GROUP_FILES`` files, or groups of about ``group_files`` if given.
    ``stop_after`` ends the run after that many groups (a planned stop). Returns the recorded table:
    path, language, status.
    """
    spark = files.sparkSession
    done = spark.read.parquet(out).select("path") if _exists(spark, out) else None
    todo = files if done is None else files.join(done.hint("merge"), "path", "left_anti")
    count = todo.count()
    groups = -(-count // (group_files or max(1, min(GROUP_FILES, -(-count // GROUPS)))))
    if groups:
        own = F.pmod(F.xxhash64("path"), F.lit(groups)).cast("int")
        work = work_folder(spark, "audit-groups")
        for name, table in (("files", todo), ("outputs", tool_outputs)):
            write_partitioned(table.withColumn("audit_group", own), f"{work}/{name}", ["audit_group"])
    for i in range(groups if stop_after is None else min(groups, stop_after)):
        group = [_group(spark, f"{work}/{name}", table, i) for name, table in (("files", files), ("outputs", tool_outputs))]
        audit_results(*group).select(*RESULT_COLUMNS).write.mode("append").parquet(out)
    if not _exists(spark, out):
        return spark.createDataFrame([], "path string, language string, status string")
    return spark.read.parquet(out).select("path", "language", "status")


def _group(spark: SparkSession, folder: str, like: DataFrame, number: int) -> DataFrame:
    """The rows of one group; Spark reads its partition alone."""
    schema = like.withColumn("audit_group", F.lit(0)).schema
    return spark.read.schema(schema).parquet(folder).filter(F.col("audit_group") == number).drop("audit_group")


def fix_until_clean(files: DataFrame, max_rounds: int = 5) -> DataFrame:
    """Repeat mechanical fixes (SQL, Python and JSON normalisation, JSON repair) and recheck.

    Each round fixes the current text of every decoded file and counts the own checks again;
    a file keeps a round's text only when its finding count drops. Rounds stop when no file
    improves or after ``max_rounds``. Each round's state is checkpointed, so lineage stays
    one round deep. Output: path, language, rounds, findings_before, findings_after, fixed.
    """
    cur = files.filter(F.col("status") == F.lit(OK)).select("path", "language", "content", "status")
    base = _count_per_file(cur)
    state = cut_lineage(
        cur.join(base, "path", "left").select(
            "path", "language", "content", "status", F.coalesce("n", F.lit(0)).alias("n"), F.lit(0).alias("rounds")
        )
    )
    start = state.select("path", F.col("n").alias("findings_before"))
    for _ in range(max_rounds):
        fixed = state.select(
            "path",
            "language",
            "status",
            "n",
            "rounds",
            "content",
            F.when(F.col("language") == "json", normalize_text(repair_json_text(F.col("content"))))
            .otherwise(normalize(F.col("language"), F.col("content")))
            .alias("_new"),
        )
        counted = _count_per_file(fixed.select("path", "language", F.col("_new").alias("content"), "status"))
        j = fixed.join(counted.withColumnRenamed("n", "_n"), "path", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
        better = F.col("_n") < F.col("n")
        nxt = cut_lineage(
            j.select(
                "path",
                "language",
                F.when(better, F.col("_new")).otherwise(F.col("content")).alias("content"),
                "status",
                F.when(better, F.col("_n")).otherwise(F.col("n")).alias("n"),
                (F.col("rounds") + F.when(better, 1).otherwise(0)).alias("rounds"),
                better.alias("_better"),
            )
        )
        improved = nxt.filter("_better").limit(1).count() > 0
        state = nxt.drop("_better")
        if not improved:
            break
    return state.join(start, "path").select(
        "path", "language", "rounds", "findings_before", F.col("n").alias("findings_after"), F.col("content").alias("fixed")
    )


def _count_per_file(files: DataFrame) -> DataFrame:
    return own_findings(files).groupBy("path").agg(F.count(F.lit(1)).alias("n"))


def mechanical_responder(requests: pd.DataFrame) -> pd.DataFrame:
    """A local stand-in for a language model: answers a request with its file's text after
    whitespace-only cleanup, in a fenced block of the file's language."""
    out = []
    for prompt, language in zip(requests["prompt"], requests["language"]):
        fence = f"```{language}\n"
        start = prompt.rfind(fence)
        body = prompt[start + len(fence):] if start >= 0 else ""
        end = body.rfind("\n```")
        body = body[:end] if end >= 0 else body
        cleaned = "\n".join(line.rstrip() for line in body.split("\n")).strip("\n")
        out.append(f"Here is the corrected file:\n\n```{language}\n{cleaned}\n```\n")
    return pd.DataFrame({"response": out})


def model_fix_generation(
    requests: DataFrame, responder: Callable[[pd.DataFrame], pd.DataFrame] = mechanical_responder, batch_rows: int = 32
) -> DataFrame:
    """Send fix requests to a model in batches and keep its responses as a tool-output table.

    ``responder`` takes a pandas frame of requests (request_id, path, language, prompt) and
    returns one ``response`` per row; it runs inside the tasks on Arrow batches of at most
    ``batch_rows`` requests, so each task keeps a bounded number of calls in flight. The
    output (path, tool, payload, received_at) feeds ``extract_fixes`` directly.
    """
    def call(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                chunk = pdf.iloc[start:start + batch_rows].reset_index(drop=True)
                answers = responder(chunk)
                yield pd.DataFrame({"request_id": chunk["request_id"], "path": chunk["path"], "response": answers["response"]})

    out = requests.select("request_id", "path", "language", "prompt").mapInPandas(
        call, "request_id string, path string, response string"
    )
    return out.select("path", F.lit(FIX_MODEL).alias("tool"), F.col("response").alias("payload"), F.current_timestamp().alias("received_at"), "request_id")


# --- loaders --------------------------------------------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return routed_files(read_table(spark, root, "source_files")), read_table(spark, root, "tool_outputs")


def load_render_reports(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return render_reports(files, all_findings(files, tools), linter_notes(tools))


def load_fix_requests(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return fix_requests(files, load_render_reports(spark, root))


def load_extract_fixes(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return extract_fixes(files, tools)


def load_normalize_sources(spark: SparkSession, root: str) -> DataFrame:
    files, _ = _inputs(spark, root)
    return normalize_sources(files)


def load_repair_json(spark: SparkSession, root: str) -> DataFrame:
    files, _ = _inputs(spark, root)
    return repair_json(files)


def load_recheck_fixes(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return recheck_fixes(files, extract_fixes(files, tools), tools, read_table(spark, root, "recheck_outputs"))


def load_write_results(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return write_results(audit_results(files, tools), results_folder(spark, "audit-results"))


def load_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    files, _ = _inputs(spark, root)
    return audit_summary(outcomes(load_write_results(spark, root), files))


def load_code_audit_run(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return code_audit_run(files, tools, results_folder(spark, "audit-run"))


def load_code_audit_changed_run(spark: SparkSession, root: str) -> DataFrame:
    return code_audit_changed_run(read_table(spark, root, "source_files"), read_table(spark, root, "tool_outputs"), results_folder(spark, "audit-changed"))


def load_code_audit_resume(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return code_audit_resume(files, tools, results_folder(spark, "audit-resume"))


def load_fix_until_clean(spark: SparkSession, root: str) -> DataFrame:
    files, _ = _inputs(spark, root)
    return fix_until_clean(files)


def load_model_fix_generation(spark: SparkSession, root: str) -> DataFrame:
    files, tools = _inputs(spark, root)
    return model_fix_generation(fix_requests(files, load_render_reports(spark, root)))
