"""Column expressions over source files: decoding, language routing and per-line text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix routing is case-sensitive; Python files count only inside a folder of Python scripts.
SQL_SUFFIX = ".sql"
JSON_SUFFIX = ".json"
PYTHON_SUFFIX = ".py"
PYTHON_SCOPE = "Python_Scripts"

LANGUAGES = ("sql", "python", "json")

OK = "ok"
UNDECODABLE = "undecodable"


def language_of(path: Column, python_scope: str = PYTHON_SCOPE) -> Column:
    """'sql', 'json' or 'python' by suffix, else NULL."""
    return (
        F.when(path.endswith(SQL_SUFFIX), F.lit("sql"))
        .when(path.endswith(JSON_SUFFIX), F.lit("json"))
        .when(path.endswith(PYTHON_SUFFIX) & path.contains(python_scope), F.lit("python"))
    )


def decode_status(content: Column) -> Column:
    """'ok' when the bytes are valid UTF-8, else 'undecodable'."""
    return F.when(F.is_valid_utf8(content.cast("string")), F.lit(OK)).otherwise(F.lit(UNDECODABLE))


def decode_text(content: Column) -> Column:
    """The bytes as text: one leading byte-order mark removed and CRLF turned into LF.

    NULL when the bytes are not valid UTF-8, so a bad file never fails the job.
    """
    text = F.try_validate_utf8(content.cast("string"))
    return F.regexp_replace(F.regexp_replace(text, "^﻿", ""), "\r\n", "\n")


def content_sha256(content: Column) -> Column:
    """Lower-case hex SHA-256 of the raw bytes."""
    return F.sha2(content, 256)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
