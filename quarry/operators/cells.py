"""Sparse column-family tables kept as a long table of cells.

A write is ``row_key, family, qualifier, value, version``.  A cell is the
address ``(row_key, family, qualifier)``; its current value is the write
with the highest version, and among equal versions the greatest value, so
the result never depends on arrival order and repeating writes changes
nothing.  Only families the table declares (exact, case-sensitive) are
applied; writes to other families go to a quarantine.

Resolution is ``max(struct(version, value))`` per cell: an ordinary
aggregate, combined on the map side, so a row edited far more often than
the rest is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import number_rows

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
# The families of the student table, in row-view column order.
STUDENT_FAMILIES = ("ID", "Description", "Courses", "Home", "Contact")


def _families(families: DataFrame) -> DataFrame:
    return families.select("family").distinct()


def declared_writes(writes: DataFrame, families: DataFrame) -> DataFrame:
    """Writes whose family is declared."""
    return writes.join(_families(families), "family", "left_semi").select(*CELL_COLUMNS)


def family_rejects(writes: DataFrame, families: DataFrame) -> DataFrame:
    """Writes naming a family the table does not declare, repeats included."""
    return writes.join(_families(families), "family", "left_anti").select(*CELL_COLUMNS)


def resolve(writes: DataFrame) -> DataFrame:
    """One row per cell: the write with the highest version, then the greatest value."""
    best = F.max(F.struct("version", "value")).alias("_best")
    return (writes.groupBy(*CELL).agg(best)
            .select(*CELL, F.col("_best.value").alias("value"),
                    F.col("_best.version").alias("version")))


def latest_cells(writes: DataFrame, families: DataFrame) -> DataFrame:
    """Current cells of the declared families."""
    return resolve(declared_writes(writes, families))


def scan(cells: DataFrame) -> DataFrame:
    """``position, row_key, family, qualifier, value`` in byte order of the address."""
    order = [F.col(c).asc() for c in CELL]
    return number_rows(cells, order, "position").select(
        "position", "row_key", "family", "qualifier", "value")


def row_view(cells: DataFrame, families: Sequence[str] = STUDENT_FAMILIES) -> DataFrame:
    """One row per row key, one ``qualifier -> value`` map per family (null if none)."""
    maps = []
    for family in families:
        entries = F.collect_list(F.when(F.col("family") == family,
                                        F.struct("qualifier", "value")))
        maps.append(F.when(F.size(entries) > 0, F.map_from_entries(entries))
                    .alias(family.lower()))
    return cells.groupBy("row_key").agg(*maps)


def home_report(cells: DataFrame) -> DataFrame:
    """``row_key, name, province`` for rows with a ``Home:Province`` cell."""
    is_province = (F.col("family") == "Home") & (F.col("qualifier") == "Province")
    is_name = (F.col("family") == "Description") & (F.col("qualifier") == "Name")
    return (cells.where(is_province | is_name)
            .groupBy("row_key")
            .agg(F.max(F.when(is_name, F.col("value"))).alias("name"),
                 F.max(F.when(is_province, F.col("value"))).alias("province"))
            .where(F.col("province").isNotNull())
            .select("row_key", F.coalesce("name", F.lit("")).alias("name"), "province"))


def qualifier_inventory(cells: DataFrame) -> DataFrame:
    """``family, qualifier, n_rows, n_empty`` over the current cells."""
    return cells.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value") == "").alias("n_empty"))


def history(writes: DataFrame, families: DataFrame) -> DataFrame:
    """Every version of every declared cell with the time it held.

    A version's value is the greatest one written with it; it holds until the
    cell's next version, and the newest one has no end.
    """
    versions = (declared_writes(writes, families).groupBy(*CELL, "version")
                .agg(F.max("value").alias("value")))
    following = F.lead("version").over(Window.partitionBy(*CELL).orderBy("version"))
    return versions.select(*CELL, F.col("version").alias("valid_from"),
                           following.alias("valid_to"), "value")
