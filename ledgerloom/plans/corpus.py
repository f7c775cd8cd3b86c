"""The file corpus: snapshots, decoding, routing to checkers, change detection and duplicates.

A corpus is a table ``source_files(path, snapshot, modified_at, length, content)``, one row per
file and snapshot, as a folder scan returns it. Every job here is a narrow projection or one
shuffle keyed by path (or by content hash), so it scales with the number of files; file bodies
are dropped before any shuffle that does not need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import content_sha256, decode_status, decode_text, language_of
from ledgerloom.sources.tables import read_table

CURRENT = "current"
PREVIOUS = "previous"


def snapshot(source_files: DataFrame, name: str = CURRENT) -> DataFrame:
    """Rows of one snapshot (filter pushed into the Parquet scan)."""
    return source_files.filter(F.col("snapshot") == F.lit(name))


def scan_files(source_files: DataFrame, name: str = CURRENT) -> DataFrame:
    """One text row per file of a snapshot: path, language, content, status.

    Content is decoded as UTF-8 without a leading byte-order mark and with CRLF as LF; bytes
    that are not UTF-8 give status 'undecodable' and NULL content instead of an error. Paths
    of any name are kept, empty files included; language is NULL for unrouted paths.
    """
    return snapshot(source_files, name).select(
        "path",
        language_of(F.col("path")).alias("language"),
        decode_text(F.col("content")).alias("content"),
        decode_status(F.col("content")).alias("status"),
    )


def routed_files(source_files: DataFrame, name: str = CURRENT) -> DataFrame:
    """Decoded files of a snapshot that some checker takes (language not NULL)."""
    return scan_files(source_files, name).filter(F.col("language").isNotNull())


def route_files(source_files: DataFrame) -> DataFrame:
    """(path, language) of every current file that routes to the SQL, Python or JSON checker."""
    return snapshot(source_files).select("path", language_of(F.col("path")).alias("language")).filter(
        F.col("language").isNotNull()
    )


def changed_files(source_files: DataFrame, full_check: str = "N") -> DataFrame:
    """Files to audit: every current routed file in full mode, else the changed ones.

    Only the exact text 'Y' selects full mode. Changed mode compares content hashes of the two
    snapshots with one full outer join on path: 'added', 'deleted' or 'modified'; files
    touched with identical bytes are not listed. ``check`` is false for deleted files.
    """
    if full_check == "Y":
        return route_files(source_files).select(
            "path", "language", F.lit("full").alias("change"), F.lit(True).alias("check")
        )
    cur = snapshot(source_files, CURRENT).select("path", content_sha256(F.col("content")).alias("_cur"))
    prev = snapshot(source_files, PREVIOUS).select("path", content_sha256(F.col("content")).alias("_prev"))
    j = cur.join(prev, "path", "full_outer")
    change = (
        F.when(F.col("_prev").isNull(), F.lit("added"))
        .when(F.col("_cur").isNull(), F.lit("deleted"))
        .when(F.col("_cur") != F.col("_prev"), F.lit("modified"))
    )
    out = j.select("path", language_of(F.col("path")).alias("language"), change.alias("change"))
    return out.filter(F.col("language").isNotNull() & F.col("change").isNotNull()).select(
        "path", "language", "change", (F.col("change") != F.lit("deleted")).alias("check")
    )


def duplicate_file_contents(source_files: DataFrame) -> DataFrame:
    """Groups of current files with identical bytes: content_sha256, files, sorted paths.

    Only the 64-character hash and the path cross the shuffle, and Spark combines partial
    groups before it, so even one content held by a third of all files stays a small row per
    task until the final merge.
    """
    hashed = snapshot(source_files).select(content_sha256(F.col("content")).alias("content_sha256"), "path")
    groups = hashed.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return groups.filter(F.col("files") >= 2)


def load_scan_files(spark: SparkSession, root: str) -> DataFrame:
    return scan_files(read_table(spark, root, "source_files"))


def load_route_files(spark: SparkSession, root: str) -> DataFrame:
    return route_files(read_table(spark, root, "source_files"))


def load_changed_files(spark: SparkSession, root: str, full_check: str = "N") -> DataFrame:
    return changed_files(read_table(spark, root, "source_files"), full_check)


def load_duplicate_file_contents(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_file_contents(read_table(spark, root, "source_files"))


# --- reference SQL (DuckDB), used by the tests ----------------------------------------------

_LANGUAGE_SQL = """CASE WHEN suffix(path, '.sql') THEN 'sql' WHEN suffix(path, '.json') THEN 'json'
     WHEN suffix(path, '.py') AND contains(path, 'Python_Scripts') THEN 'python' END"""

ROUTE_FILES_SQL = f"""
SELECT path, language FROM (SELECT path, {_LANGUAGE_SQL} AS language FROM source_files WHERE snapshot = 'current')
WHERE language IS NOT NULL
"""

CHANGED_FILES_SQL = f"""
WITH c AS (SELECT path, content FROM source_files WHERE snapshot = 'current'),
p AS (SELECT path, content FROM source_files WHERE snapshot = 'previous'),
j AS (
    SELECT coalesce(c.path, p.path) AS path,
           CASE WHEN p.path IS NULL THEN 'added' WHEN c.path IS NULL THEN 'deleted' WHEN c.content <> p.content THEN 'modified' END AS change
    FROM c FULL OUTER JOIN p ON c.path = p.path
),
r AS (SELECT path, {_LANGUAGE_SQL} AS language, change FROM j)
SELECT path, language, change, change <> 'deleted' AS "check" FROM r WHERE language IS NOT NULL AND change IS NOT NULL
"""

DUPLICATE_FILE_CONTENTS_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS files, list_sort(list(path)) AS paths
FROM source_files WHERE snapshot = 'current' GROUP BY 1 HAVING count(*) >= 2
"""
