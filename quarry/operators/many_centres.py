"""Assign points to hundreds of centres without measuring most distances.

Centres are grouped around pivots, some of the centres themselves that lie far
apart. A point first measures its distance to every pivot. By the triangle
inequality, no member of a group is nearer to the point than the pivot's
distance less the group's radius, and no single member is nearer than the
difference between its own distance to the pivot and the point's. Groups are
visited in the order of their bound, and whatever can't beat the best centre so
far is skipped. The result is the same as measuring every distance.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import squared_distance
from quarry.operators.clustering import Centre

#: Share of a distance that rounding may take from it; bounds give way by as much.
_SLACK = 1e-9
_GROUPS = ("array<struct<pivot:array<double>,radius:double,"
           "members:array<struct<reach:double,cluster_id:int,center:array<double>>>>>")


def group_centres(centres: Sequence[Centre]) -> list[tuple[Centre, list[tuple[float, Centre]]]]:
    """Pivots, each with the centres nearest to it and their distances from it.

    There are about as many pivots as centres in a group. Every next pivot is
    the centre farthest from all pivots so far.
    """
    pivots = [centres[0]]
    nearest = [(math.dist(c.center, pivots[0].center), 0) for c in centres]
    while len(pivots) < math.isqrt(len(centres)):
        farthest = max(range(len(centres)), key=lambda i: nearest[i][0])
        pivots.append(centres[farthest])
        nearest = [min(old, (math.dist(c.center, pivots[-1].center), len(pivots) - 1))
                   for old, c in zip(nearest, centres)]
    groups = [(pivot, []) for pivot in pivots]
    for (reach, group), centre in zip(nearest, centres):
        groups[group][1].append((reach, centre))
    return [g for g in groups if g[1]]


def _group_table(centres: Sequence[Centre]) -> Column:
    return F.from_json(F.lit(json.dumps([
        {"pivot": pivot.center, "radius": max(reach for reach, _ in members),
         "members": [{"reach": reach, "cluster_id": c.cluster_id, "center": c.center}
                     for reach, c in members]}
        for pivot, members in group_centres(centres)])), _GROUPS)


def nearest_of_many(coords: Column, centres: Sequence[Centre]) -> Column:
    """``struct(near, measured)``: the nearest centre and the number of distances computed.

    ``near`` is ``struct(distance, cluster_id)``; ties go to the lowest id.
    """
    size = len(centres[0].center)

    def distance(center: Column) -> Column:
        return F.sqrt(squared_distance(coords, center, size))

    def reached(group: Column) -> Column:
        return F.struct(distance(group["pivot"]).alias("away"), group["radius"].alias("radius"),
                        group["members"].alias("members"))

    def bounded(group: Column) -> Column:
        return F.struct((group["away"] * (1 - _SLACK) - group["radius"] * (1 + _SLACK)).alias("bound"),
                        group["away"].alias("away"), group["members"].alias("members"))

    def visit(best: Column, group: Column) -> Column:
        limit, away = best["near"]["distance"], group["away"]
        promising = F.filter(group["members"], lambda m: F.abs(away - m["reach"])
                             <= limit + _SLACK * (away + m["reach"]))
        measured = F.transform(promising, lambda m: F.struct(
            distance(m["center"]).alias("distance"), m["cluster_id"].alias("cluster_id")))
        closer = F.struct(F.least(best["near"], F.array_min(measured)).alias("near"),
                          (best["measured"] + F.size(promising)).alias("measured"))
        return F.when(group["bound"] > limit, best).otherwise(closer)

    groups = F.array_sort(F.transform(F.transform(_group_table(centres), reached), bounded))
    start = F.struct(
        F.struct(F.lit(math.inf).alias("distance"), F.lit(None).cast("int").alias("cluster_id"))
        .alias("near"), F.size(_group_table(centres)).alias("measured"))
    return F.aggregate(groups, start, visit)


def assign_to_many(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """``point_id, coords, cluster_id, distance, measured`` of each point's nearest centre.

    ``measured`` counts the distances computed for the point, those to pivots included.
    """
    found = F.col("found")
    return (points.select("point_id", "coords",
                          nearest_of_many(F.col("coords"), centres).alias("found"))
            .select("point_id", "coords", found["near"]["cluster_id"].alias("cluster_id"),
                    found["near"]["distance"].alias("distance"), found["measured"].alias("measured")))
