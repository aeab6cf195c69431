"""Tables saved in key order: ranges, single keys, and how few files they open."""

from __future__ import annotations

import pytest

from quarry.plans import cells
from quarry.sources.sorted_files import read_all, read_key, read_range, write_sorted
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sorted") / "table")
    rows = [(f"{k:04d}", i) for k in range(0, 400, 2) for i in range(k % 3 + 1)] + [("é", 1), ("z", 1)]
    write_sorted(spark.createDataFrame(rows, "key string, n int").repartition(4), path, "key", "n", slices=8)
    return path, rows


@pytest.mark.parametrize("start, stop", [
    ("0000", "0100"), ("0101", "0103"), ("", "~"), ("0399", "é"), ("z", "zz"), ("5", "5"), ("9", "1"), ("é", "ê")])
def test_ranges(spark, saved, start, stop):
    path, rows = saved
    expected = [r for r in rows if start.encode() <= r[0].encode() < stop.encode()]
    assert_same_rows(spark_rows(read_range(spark, path, "key", start, stop)), expected)


def test_neighbouring_ranges_add_up(spark, saved):
    path, rows = saved
    parts = [spark_rows(read_range(spark, path, "key", *r)) for r in (("", "0133"), ("0133", "0250"), ("0250", "ÿ"))]
    assert_same_rows(sum(parts, []), rows)
    assert_same_rows(spark_rows(read_all(spark, path)), rows)


def test_a_lookup_opens_one_slice(spark, saved):
    path, rows = saved
    found = read_key(spark, path, "key", "0122")
    assert_same_rows(spark_rows(found), [r for r in rows if r[0] == "0122"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "slice" in plan.split("PartitionFilters: [")[1].split("]")[0]
    near = read_range(spark, path, "key", "0120", "0124")
    assert spark_rows(near) and "PushedFilters" in near._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(read_key(spark, path, "key", "0121")) == []


def test_a_table_without_rows(spark, tmp_out):
    write_sorted(spark.createDataFrame([], "key string, n int"), f"{tmp_out}/t", "key")
    assert read_all(spark, f"{tmp_out}/t").collect() == []
    assert read_key(spark, f"{tmp_out}/t", "key", "a").collect() == []


def test_range_scan_equals_the_range_of_the_scan(spark, sf0001):
    start, stop = cells.SCANNED_KEYS
    expected = [r for r in spark_rows(cells.cell_latest(spark, sf0001)) if start <= r[0] < stop]
    assert expected
    assert_same_rows(spark_rows(cells.cell_range_scan(spark, sf0001)), expected)
