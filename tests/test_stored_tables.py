"""Stored tables: days are replaced, emptied and corrected exactly.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import threading
from pathlib import Path

import pytest
from jornada.sources.sinks import correct_days, new_folder, replace_days, store_daily, write_together


def table(spark, *rows):
    return spark.createDataFrame([(dt.date(2024, 1, d), i, v) for d, i, v in rows], "data date, id long, v string")


def stored(spark, path):
    return {(r.data.day, r.id, r.v) for r in spark.read.parquet(path).collect()}


def files(path: str) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_each_call_stores_its_own_days(spark):
    first = store_daily(spark, table(spark, (1, 1, "a"), (2, 1, "a")), "own_days", ["id"])
    second = store_daily(spark, table(spark, (2, 1, "a")), "own_days", ["id"])
    assert (first.count(), second.count()) == (2, 1)


def test_window_days_without_rows_are_emptied(spark):
    path = new_folder(spark, "emptied")
    window = (dt.date(2024, 1, 3), dt.date(2024, 1, 6))
    replace_days(table(spark, *((d, i, "old") for d in range(1, 7) for i in (1, 2))), path, "data", ["id"], window)
    fresh = table(spark, (4, 1, "new"))
    for _ in range(2):
        replace_days(fresh, path, "data", ["id"], window)
        assert stored(spark, path) == {(d, i, "old") for d in (1, 2) for i in (1, 2)} | {(4, 1, "new")}
    replace_days(fresh.where("false"), path, "data", ["id"], window)
    assert stored(spark, path) == {(d, i, "old") for d in (1, 2) for i in (1, 2)}


def test_only_days_with_a_difference_are_written(spark):
    path = new_folder(spark, "corrected")
    replace_days(table(spark, (1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (3, 1, "gone"), (4, 1, "same"), (4, 2, None)), path, "data", ["id"])
    before = files(path)
    affected = table(spark, (1, 1, ""), (1, 3, ""), (3, 1, ""), (4, 1, ""), (4, 2, ""), (5, 1, "")).select("data", "id")
    # The fresh rows hold one that isn't said to be affected, which stays as stored.
    fresh = table(spark, (1, 1, "A"), (1, 3, "c"), (4, 1, "same"), (4, 2, None), (5, 1, "late"), (2, 1, "ignored"))
    changes = {(r.data.day, r.id, r.old and r.old.v, r.new and r.new.v) for r in correct_days(spark, path, affected, fresh, ["id"]).collect()}
    assert changes == {(1, 1, "a", "A"), (1, 3, None, "c"), (3, 1, "gone", None), (5, 1, None, "late")}
    assert stored(spark, path) == {(1, 1, "A"), (1, 2, "b"), (1, 3, "c"), (2, 1, "a"), (4, 1, "same"), (4, 2, None), (5, 1, "late")}
    after = files(path)
    kept = {p for p in before if "2024-01-02" in p or "2024-01-04" in p}
    assert kept and all(after.get(p) == before[p] for p in kept)
    assert correct_days(spark, path, affected, fresh, ["id"]).isEmpty() and files(path) == after


def test_a_failed_write_is_raised(spark):
    def fail() -> None:
        raise ValueError("no such table")

    with pytest.raises(ValueError, match="no such table"):
        write_together(spark, [fail, lambda: None])
