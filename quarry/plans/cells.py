"""Student-table jobs: queries over ``cell_writes`` and ``cell_families``, and
the table's life cycle as a Spark catalog table.

The stored table keeps every resolved batch of writes in a partition of its
own, so an upsert costs what its batch costs and leaves other files alone.
Reading resolves the batches together. A batch that is merged again replaces
its own partition. Declared families and the version each was added in live
in a table property.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as ops
from quarry.session import scratch_path
from quarry.sources.sorted_files import read_range, write_sorted
from quarry.sources.tables import read_table

#: Row keys that the range scan reads: from the first up to, but without, the second.
SCANNED_KEYS = ("0000000020", "0000000120")
FAMILIES_PROPERTY = "quarry.families"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cell_writes"), read_table(spark, data_dir, "cell_families")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_cells(*_inputs(spark, data_dir))


def cell_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every cell of the declared families."""
    return _latest(spark, data_dir)


def cell_family_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes naming an undeclared family."""
    return ops.family_rejects(*_inputs(spark, data_dir))


def cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current cell, numbered in row, family and qualifier order."""
    return ops.scan(_latest(spark, data_dir))


def cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student with a qualifier map per family."""
    return ops.row_view(_latest(spark, data_dir))


def home_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and province of every student with a province."""
    return ops.home_report(_latest(spark, data_dir))


def qualifier_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifiers per family with row and empty-value counts."""
    return ops.qualifier_inventory(_latest(spark, data_dir))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each cell has held, with the versions it held from and until."""
    return ops.history(*_inputs(spark, data_dir))


def cell_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of a range of students, looked up in the saved table."""
    path = scratch_path(spark, "sorted-cells")
    write_sorted(_latest(spark, data_dir), path, "row_key", "family", "qualifier")
    return read_range(spark, path, "row_key", *SCANNED_KEYS)


# --- the stored table -----------------------------------------------------

def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(spark: SparkSession, name: str, families: dict[str, int],
                 replace: bool = False, location: str | None = None) -> None:
    """Create an empty cell table with the given families (and added versions).

    An existing table is an error unless ``replace`` is set.
    """
    if spark.catalog.tableExists(name):
        if not replace:
            raise ValueError(f"table {name} exists; pass replace=True to replace it")
        drop_table(spark, name)
    prop = f"{_quote(FAMILIES_PROPERTY)} = {_quote(json.dumps(families, sort_keys=True))}"
    for table, suffix in ((name, ""), (f"{name}_rejects", "_rejects")):
        where = f" LOCATION {_quote(location.rstrip('/') + suffix)}" if location else ""
        spark.sql(f"CREATE TABLE {table} (row_key STRING, family STRING, qualifier STRING, "
                  f"value STRING, version BIGINT, batch STRING) USING parquet "
                  f"PARTITIONED BY (batch){where} TBLPROPERTIES ({prop})")


def _property(spark: SparkSession, name: str, key: str) -> str:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name} ({_quote(key)})").collect()
    return rows[0]["value"]


def declared_families(spark: SparkSession, name: str) -> dict[str, int]:
    """The table's families and the version each was added in."""
    return json.loads(_property(spark, name, FAMILIES_PROPERTY))


def add_family(spark: SparkSession, name: str, family: str, version: int) -> None:
    """Declare one more family; stored cells are untouched."""
    families = declared_families(spark, name)
    families.setdefault(family, int(version))
    value = json.dumps(families, sort_keys=True)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES "
              f"({_quote(FAMILIES_PROPERTY)} = {_quote(value)})")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table (Spark removes a managed table's data) and its quarantine."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_rejects")


def _batch_name(writes: DataFrame) -> str:
    """A name that only the same writes give, in whatever order they come."""
    row = writes.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64(*ops.CELL_COLUMNS).cast("decimal(38,0)"))).first()
    return f"{row[0]}_{row[1] or 0}"


def _replace_batch(spark: SparkSession, table: str, batch: str, rows: DataFrame) -> None:
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch = {_quote(batch)}) "
              "SELECT * FROM {rows}", rows=rows.select(*ops.CELL_COLUMNS))


def upsert(spark: SparkSession, name: str, writes: DataFrame, batch: str | None = None
           ) -> DataFrame:
    """Merge ``writes`` into the table; return the rejected writes.

    Rejected writes (undeclared families) are kept in ``<name>_rejects``.
    ``batch`` names the writes, by default after their content. Merging a
    batch again replaces what it wrote before, in both tables.
    """
    families = list(declared_families(spark, name))
    writes = writes.select(*ops.CELL_COLUMNS)
    batch = batch or _batch_name(writes)
    known = F.col("family").isin(families)
    rejects = writes.where(~known)
    _replace_batch(spark, f"{name}_rejects", batch, rejects)
    _replace_batch(spark, name, batch, ops.resolve(writes.where(known)))
    return rejects


def table_cells(spark: SparkSession, name: str) -> DataFrame:
    """The stored current cells as ``row_key, family, qualifier, value, version``."""
    return ops.resolve(spark.table(name)).select(*ops.CELL_COLUMNS)


def compact(spark: SparkSession, name: str, into: str, location: str | None = None) -> None:
    """Write the current cells of ``name`` to a new table ``into``, as one batch.

    Reading a table gets slower with the number of its batches; the compacted
    table starts with one. Swap the two, then drop the old one.
    """
    create_table(spark, into, declared_families(spark, name), location=location)
    _replace_batch(spark, into, "compacted", table_cells(spark, name))


def store_latest_cells(spark: SparkSession, writes: DataFrame, families: DataFrame,
                       name: str, replace: bool = False) -> DataFrame:
    """Create the table from the family list and load every write into it."""
    fams = {r.family: int(r.added_version) for r in families.collect()}
    create_table(spark, name, fams, replace=replace)
    upsert(spark, name, writes)
    return table_cells(spark, name)


# --- reference SQL ----------------------------------------------------------

_LATEST_SQL = """
WITH d AS (SELECT * FROM cell_writes WHERE family IN (SELECT family FROM cell_families)),
latest AS (
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value DESC) AS rn FROM d)
  WHERE rn = 1)
"""

CELL_LATEST_SQL = _LATEST_SQL + "SELECT * FROM latest"
CELL_FAMILY_REJECTS_SQL = """
SELECT row_key, family, qualifier, value, version FROM cell_writes
WHERE family NOT IN (SELECT family FROM cell_families)
"""
CELL_SCAN_SQL = _LATEST_SQL + """
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS position,
       row_key, family, qualifier, value
FROM latest
"""
HOME_REPORT_SQL = _LATEST_SQL + """
SELECT p.row_key, coalesce(n.value, '') AS name, p.value AS province
FROM latest p LEFT JOIN latest n
  ON n.row_key = p.row_key AND n.family = 'Description' AND n.qualifier = 'Name'
WHERE p.family = 'Home' AND p.qualifier = 'Province'
"""
QUALIFIER_INVENTORY_SQL = _LATEST_SQL + """
SELECT family, qualifier, count(*) AS n_rows, count(*) FILTER (WHERE value = '') AS n_empty
FROM latest GROUP BY family, qualifier
"""


def _map_sql(family: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE family = '{family}') > 0 THEN "
            f"map_from_entries(list(struct_pack(k := qualifier, v := value)) "
            f"FILTER (WHERE family = '{family}')) END AS {family.lower()}")


CELL_ROWS_SQL = _LATEST_SQL + "SELECT row_key, " + ", ".join(
    _map_sql(f) for f in ops.STUDENT_FAMILIES) + " FROM latest GROUP BY row_key"

CELL_HISTORY_SQL = """
WITH v AS (
  SELECT row_key, family, qualifier, version, max(value) AS value FROM cell_writes
  WHERE family IN (SELECT family FROM cell_families)
  GROUP BY row_key, family, qualifier, version)
SELECT row_key, family, qualifier, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to,
       value
FROM v
"""

CELL_RANGE_SCAN_SQL = _LATEST_SQL + f"""
SELECT * FROM latest WHERE row_key >= '{SCANNED_KEYS[0]}' AND row_key < '{SCANNED_KEYS[1]}'
"""
