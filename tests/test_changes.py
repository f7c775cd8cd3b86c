"""Proposed fixes against a plain line comparison, models behind a change, builds compared, headers merged."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import fix_review as R
from ledgerloom.plans.model_order import load_models_affected_by_change
from ledgerloom.plans.staging import upsert_sales_orders
from ledgerloom.session import work_folder


def longest_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
    return row[-1]


@pytest.mark.parametrize("block", [3, 64, 4096])
def test_common_lines(monkeypatch, block):
    monkeypatch.setattr(R, "BLOCK_LINES", block)
    pick = random.Random(block)
    for _ in range(300):
        a, b = ([pick.choice("abcde") for _ in range(pick.randrange(40))] for _ in range(2))
        assert R.common_lines(a, b) == longest_common(a, b)


def test_review_of_fixes(spark):
    # Made-up files for the test.
    cases = {
        "same": ("a\nb\n", "a\nb", ("none", 0, 0)),
        "blanks": ("a \n\tb\n\n", "a\nb\n", ("white_space", 3, 2)),
        "text": ("a\nb\nc", "b\nd", ("text", 2, 1)),
        "empty": ("", "x", ("text", 0, 1)),
        "undecodable": (None, "x", (None, None, None)),
    }
    files = spark.createDataFrame([(p, c[0]) for p, c in cases.items()], "path string, content string")
    fixes = spark.createDataFrame([*((p, "sql", c[1], "fixed") for p, c in cases.items()), ("none", "sql", None, "no_block")], "path string, language string, fixed string, status string")
    got = {r.path: (r.change, r.removed_lines, r.added_lines) for r in R.fix_review(files, fixes).collect()}
    assert got == {p: c[2] for p, c in cases.items()}


def test_models_affected_by_change(spark, sf):
    texts: dict = {"previous": {}, "current": {}}
    for r in spark.read.parquet(f"{sf}/source_files.parquet").where(F.col("path").endswith(".sql")).collect():
        texts[r.snapshot][r.path] = bytes(r.content)

    def name(path: str) -> tuple[str, str]:
        *folders, file = path.split("/")
        return "/".join(folders[:4]), file[:-4]

    old, new = texts["previous"], texts["current"]
    distance = {name(p): 0 for p in old.keys() | new.keys() if old.get(p) != new.get(p)}
    links = set()
    for path, content in new.items():
        try:
            text = content.decode()
        except UnicodeDecodeError:
            continue
        repository, model = name(path)
        links |= {(repository, model, m[2]) for m in re.finditer(r"\{\{\s*ref\s*\(\s*(['\"])(.*?)\1\s*\)\s*\}\}", text)}
    grown = True
    while grown:
        grown = False
        for repository, model, other in links:
            far = distance.get((repository, other), 10**9) + 1
            if far < distance.get((repository, model), 10**9):
                distance[repository, model], grown = far, True
    current = {name(p) for p in new}
    got = {(r.repository, r.model): r.distance for r in load_models_affected_by_change(spark, sf).collect()}
    assert got == {k: d for k, d in distance.items() if k in current}
    assert max(got.values()) > 0


def test_upsert_of_order_headers(spark):
    def rows(*own):
        return spark.createDataFrame([(k, c, dt.datetime(2020, 1, day)) for k, c, day in own], "order_id long, customer_id long, last_edited_when timestamp")

    first = upsert_sales_orders(rows((1, 10, 1), (2, 20, 5), (2, 20, 5)), work_folder(spark, "orders"))
    second = upsert_sales_orders(rows((1, None, 2), (2, 21, 4), (3, 30, 1)), work_folder(spark, "orders"), first)
    assert {(r.order_id, r.customer_id) for r in second.collect()} == {(1, None), (2, 20), (3, 30)}
    again = upsert_sales_orders(first, work_folder(spark, "orders"), second)
    assert sorted(again.collect()) == sorted(second.collect())
