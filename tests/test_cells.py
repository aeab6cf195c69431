"""Student table: reference SQL, the small table of writes, and the table life cycle."""

from __future__ import annotations

import uuid

import pytest

from quarry.operators import cells as ops
from quarry.plans import cells as plan
from tests.helpers import assert_matches_sql, assert_same_rows, duck, spark_rows

CASES = [
    (plan.cell_latest, plan.CELL_LATEST_SQL),
    (plan.cell_family_rejects, plan.CELL_FAMILY_REJECTS_SQL),
    (plan.cell_scan, plan.CELL_SCAN_SQL),
    (plan.cell_rows, plan.CELL_ROWS_SQL),
    (plan.home_report, plan.HOME_REPORT_SQL),
    (plan.qualifier_inventory, plan.QUALIFIER_INVENTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), duck(sf001), sql)


SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def _writes(spark):
    return spark.createDataFrame([
        ("r1", "Description", "Name", "Ada", 1), ("r1", "Home", "Province", "North", 2),
        ("r1", "Home", "Province", "South", 3), ("r2", "Home", "Province", "East", 4),
        ("r3", "Description", "Name", "Bo", 5), ("r3", "Hobby", "Chess", "yes", 6),
        ("r2", "Home", "Province", "West", 4), ("r2", "Home", "Province", "Old", 1)], SCHEMA)


def _families(spark):
    return spark.createDataFrame([(f, 1) for f in ops.STUDENT_FAMILIES],
                                 "family string, added_version bigint")


def test_small_table(spark):
    latest = ops.latest_cells(_writes(spark), _families(spark))
    got = {(r.row_key, r.family, r.qualifier): r.value for r in latest.collect()}
    assert got == {("r1", "Description", "Name"): "Ada", ("r1", "Home", "Province"): "South",
                   ("r2", "Home", "Province"): "West", ("r3", "Description", "Name"): "Bo"}
    report = sorted(tuple(r) for r in ops.home_report(latest).collect())
    assert report == [("r1", "Ada", "South"), ("r2", "", "West")]
    rejects = ops.family_rejects(_writes(spark), _families(spark)).collect()
    assert [r.family for r in rejects] == ["Hobby"]


def test_latest_does_not_depend_on_order(spark, sf001):
    a = plan.cell_latest(spark, sf001)
    writes, fams = plan._inputs(spark, sf001)
    b = ops.latest_cells(writes.unionByName(writes).repartition(7), fams)
    assert_same_rows(spark_rows(a), spark_rows(b))


def test_table_life_cycle(spark):
    name = f"cells_{uuid.uuid4().hex[:8]}"
    plan.create_table(spark, name, {f: 1 for f in ops.STUDENT_FAMILIES if f != "Contact"})
    with pytest.raises(ValueError):
        plan.create_table(spark, name, {"ID": 1})
    plan.upsert(spark, name, _writes(spark))
    first = spark_rows(plan.table_cells(spark, name))
    plan.upsert(spark, name, _writes(spark))
    assert_same_rows(spark_rows(plan.table_cells(spark, name)), first)
    contact = spark.createDataFrame([("r1", "Contact", "Email", "a@example.org", 9)], SCHEMA)
    assert plan.upsert(spark, name, contact).count() == 1
    plan.add_family(spark, name, "Contact", 9)
    assert "Contact" in plan.declared_families(spark, name)
    plan.upsert(spark, name, contact)
    later = spark.createDataFrame([("r1", "Courses", "English", "90", 10)], SCHEMA)
    plan.upsert(spark, name, later)
    cells = {(r.row_key, r.family, r.qualifier): r.value
             for r in plan.table_cells(spark, name).collect()}
    assert cells[("r1", "Contact", "Email")] == "a@example.org"
    assert cells[("r1", "Courses", "English")] == "90"
    assert cells[("r1", "Home", "Province")] == "South"
    plan.drop_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_bulk_load_equals_latest(spark, sf001):
    writes, fams = plan._inputs(spark, sf001)
    name = f"cells_{uuid.uuid4().hex[:8]}"
    stored = plan.store_latest_cells(spark, writes, fams, name)
    assert_same_rows(spark_rows(stored), spark_rows(plan.cell_latest(spark, sf001)))
    plan.drop_table(spark, name)
