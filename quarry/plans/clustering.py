"""Clustering jobs over the ``points`` and ``seed_centres`` tables, or over paths.

Defaults: dimension 6, three steps, the caller's starting centres.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import euclidean
from quarry.operators import clustering as km
from quarry.operators.many_centres import assign_to_many
from quarry.operators.topics import describe_clusters
from quarry.sources import points as pts
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.sinks import (read_centres, write_centre_iteration, write_centres,
                                  write_labelled_points)
from quarry.sources.tables import read_table
from quarry.streaming.common import path_exists

STEPS = 3
SEED = 10
K = 5
MANY = 200
RESTARTS = 5
RESTART_STEPS = 5


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.valid_points(read_table(spark, data_dir, "points"))


def _seeds(spark: SparkSession, data_dir: str) -> list[km.Centre]:
    return km.collect_centres(read_table(spark, data_dir, "seed_centres"))


def _history(spark: SparkSession, data_dir: str, steps: int = STEPS) -> list[list[km.Centre]]:
    return km.fit(_points(spark, data_dir), _seeds(spark, data_dir), steps)


def point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that cannot be clustered, with the first reason that applies."""
    return pts.point_rejects(read_table(spark, data_dir, "points"))


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest starting centre and the distance to it."""
    return km.assign(_points(spark, data_dir), _seeds(spark, data_dir)).drop("coords")


def nearest_of_many_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest of 200 centres, and how many distances that took."""
    points = _points(spark, data_dir)
    centres = km.collect_centres(km.seed_centres(points, MANY, SEED))
    return assign_to_many(points, centres).drop("coords")


def point_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance from every valid point to every starting centre."""
    return km.point_centre_table(_points(spark, data_dir), _seeds(spark, data_dir))


def hamming_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hamming distance between the sign patterns of every point and centre."""
    return km.point_centre_table(_points(spark, data_dir), _seeds(spark, data_dir), "hamming")


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and member counts of iterations 0 to 3 from the starting centres."""
    return km.history_frame(spark, _history(spark, data_dir))


def kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point labelled with its nearest final centre."""
    history = _history(spark, data_dir)
    return km.assign(_points(spark, data_dir), history[-1]).select("point_id", "cluster_id")


def kmeans_labels_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point labelled with the centres of the next-to-last iteration."""
    history = _history(spark, data_dir)
    return km.assign(_points(spark, data_dir), history[-2]).select("point_id", "cluster_id")


def kmeans_seed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five distinct valid points chosen at random, repeatably for the seed."""
    return km.seed_centres(_points(spark, data_dir), K, SEED)


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step from the starting centres: new centres and member counts."""
    new = km.step(_points(spark, data_dir), _seeds(spark, data_dir))
    return km.history_frame(spark, [new]).drop("iteration")


def kmeans_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres once no point changes cluster (at most 100 steps)."""
    steps, centres = km.fit_until_stable(_points(spark, data_dir), _seeds(spark, data_dir))
    return (km.history_frame(spark, [centres])
            .withColumn("iteration", F.lit(steps).cast("int")))


def cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances for every iteration."""
    points = _points(spark, data_dir)
    history = km.fit(points, _seeds(spark, data_dir), STEPS)
    sse = km.squared_error(points, history)
    return spark.createDataFrame(list(enumerate(sse)), "iteration int, sse double")


def centre_movement(history: DataFrame) -> DataFrame:
    """``iteration, cluster_id, shift``: distance each centre moved in each step."""
    previous = F.lag("center").over(Window.partitionBy("cluster_id").orderBy("iteration"))
    return (history.withColumn("_prev", previous)
            .where(F.col("iteration") >= 1)
            .select("iteration", "cluster_id",
                    euclidean(F.col("center"), F.col("_prev")).alias("shift")))


def centre_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each centre moved at each of the three steps."""
    return centre_movement(km.history_frame(spark, _history(spark, data_dir)))


def kmeans_restarts(spark: SparkSession, data_dir: str, labelled_path: str | None = None
                    ) -> DataFrame:
    """Five runs from random starts, compared by squared error, the best one marked.

    Every valid point is written to ``labelled_path`` (by default a new folder
    in the shared checkpoint folder) with its cluster in the best run.
    """
    checkpoint_root(spark)
    points = _points(spark, data_dir).checkpoint(eager=True)
    starts = [km.seed_centres(points, K, SEED + run).collect() for run in range(RESTARTS)]
    final = [km.fit(points, [km.Centre(r["cluster_id"], 0, tuple(r["center"])) for r in start],
                    RESTART_STEPS)[-1] for start in starts]
    errors = km.squared_error(points, final)
    best = errors.index(min(errors))
    write_labelled_points(km.assign(points, final[best]),
                          labelled_path or scratch_path(spark, "kmeans-best-run"))
    rows = [(run + 1, c.cluster_id, start["point_id"], c.n_points, list(c.center), errors[run],
             run == best)
            for run in range(RESTARTS) for start, c in zip(starts[run], final[run])]
    return spark.createDataFrame(
        rows, "run int, cluster_id int, start_point_id bigint, n_points bigint, "
              "center array<double>, sse double, best boolean")


def kmeans_centre_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centre files that a run of three steps saves, read back."""
    out = scratch_path(spark, "kmeans-files")
    kmeans_job(spark, f"{data_dir}/points.parquet", f"{data_dir}/seed_centres.parquet", STEPS, out)
    return read_centres(spark, f"{out}/centres")


def kmeans_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled-point lines that a run of three steps writes, with their parsed values."""
    out = scratch_path(spark, "kmeans-labelled")
    kmeans_job(spark, f"{data_dir}/points.parquet", f"{data_dir}/seed_centres.parquet", STEPS, out)
    parts = F.split("value", "\t", 2)
    return spark.read.text(f"{out}/labelled").select(
        F.col("value").alias("line"), F.split(parts[0], ",").cast("array<double>").alias("coords"),
        parts[1].cast("int").alias("cluster_id"))


# --- jobs with explicit paths ---------------------------------------------

def _save_iteration(spark: SparkSession, path: str):
    def save(iteration: int, centres: list[km.Centre]) -> None:
        write_centre_iteration(km.history_frame(spark, [centres]), path, iteration)
    return save


def _same_inputs(spark: SparkSession, points: DataFrame, starting: list[km.Centre],
                 path: str) -> None:
    row = points.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("point_id", "coords").cast("decimal(38,0)"))).first()
    inputs = f"{row[0]} points, checksum {row[1]}, from {[c.center for c in starting]}"
    if not path_exists(spark, path):
        spark.createDataFrame([(inputs,)], "value string").coalesce(1).write.text(path)
    elif spark.read.text(path).first()[0] != inputs:
        raise ValueError(f"{path} belongs to a run on other points or starting centres")


def kmeans_job(spark: SparkSession, points_path: str, centres_path: str | None, steps: int,
               output_path: str, dim: int = pts.DIMENSION, label_with_previous: bool = False,
               k: int = K, seed: int = SEED) -> list[list[km.Centre]]:
    """Fit k-means and save everything.

    ``points_path`` and ``centres_path`` are Parquet tables (``point_id,
    coords`` and ``cluster_id, center``).  Without a table of centres the run
    starts at ``k`` points that ``seed`` chooses.  Writes the centres of each
    iteration to ``<output>/centres/iteration=<i>`` as ``id,count,x1,...``
    lines as soon as the iteration finishes, and the labelled points to
    ``<output>/labelled`` as ``x1,...<TAB>cluster_id`` lines.  A run started
    again on the same output resumes after the last saved iteration, and
    fails if the points or the starting centres are not those it began with.
    """
    points = pts.valid_points(spark.read.parquet(points_path), dim)
    starting = km.collect_centres(spark.read.parquet(centres_path) if centres_path
                                  else km.seed_centres(points, k, seed))
    centres_dir = os.path.join(output_path, "centres")
    _same_inputs(spark, points, starting, os.path.join(output_path, "inputs"))
    history = load_history(spark, centres_dir)
    done = km.fit(points, starting, steps, history=history,
                  on_iteration=_save_iteration(spark, centres_dir))
    if history and len(history) > len(done):
        # An earlier run went further; its later iterations are not part of this one.
        write_centres(km.history_frame(spark, done), centres_dir)
    label_centres = done[-2] if label_with_previous and len(done) > 1 else done[-1]
    labelled = km.assign(points, label_centres)
    write_labelled_points(labelled, os.path.join(output_path, "labelled"))
    return done


def kmeans_text_job(spark: SparkSession, points_path: str, centres_path: str, steps: int,
                    output_path: str, dim: int) -> list[list[km.Centre]]:
    """Fit k-means to point lines ``x1,...,xd`` from a saved centre file.

    The centre file has lines ``id,count,x1,...,xd``. Writes to ``output_path``:
    ``centres/iteration=<i>``, ``labelled`` (every used line unchanged, a tab,
    its final cluster) and ``rejects`` (``source, line_no, line`` of unusable
    lines). Equal lines are points of their own.
    """
    parts = F.split("value", ",", -1)
    saved = spark.read.text(centres_path).select(
        parts[0].cast("int"), parts[1].cast("bigint"),
        F.slice(parts, 3, dim).cast("array<double>")).collect()
    starting = sorted((km.Centre(r[0], r[1], tuple(r[2])) for r in saved),
                      key=lambda c: c.cluster_id)
    coords = pts.line_coords(F.col("line"), dim)
    (pts.numbered_lines(spark, points_path).where(coords.isNull())
     .write.mode("overwrite").parquet(f"{output_path}/rejects"))
    points = (spark.read.text(points_path).withColumnRenamed("value", "line")
              .select("line", coords.alias("coords")).where(F.col("coords").isNotNull()))
    save = _save_iteration(spark, f"{output_path}/centres")
    save(0, starting)
    done = km.fit(points, starting, steps, history=[starting], on_iteration=save)
    label = km.nearest(F.col("coords"), done[-1])["cluster_id"].cast("string")
    (points.select(F.concat("line", F.lit("\t"), label).alias("value"))
     .write.mode("overwrite").text(f"{output_path}/labelled"))
    return done


def embedding_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics among the embeddings: size, mean direction and most typical vector of each."""
    table = read_table(spark, data_dir, "embeddings")
    return topics_job(spark, table, "vec_id", "embedding", scratch_path(spark, "topics"))


def topics_job(spark: SparkSession, table: DataFrame, id_col: str, vector_col: str, out_path: str,
               k: int = K, steps: int = STEPS, size: int = 64) -> DataFrame:
    """Cluster vectors by k-means, save each with its ``cluster_id``, and describe the clusters.

    Vectors of another ``size``, or with an element that is null or not
    finite, are left out. The ``k`` vectors with the lowest ids are the first
    centres; fewer usable vectors are an error.
    """
    coords = F.col(vector_col).cast("array<double>")
    finite = F.forall(coords, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    points = table.select(F.col(id_col).alias("point_id"), coords.alias("coords")).where(
        (F.size(vector_col) == size) & finite)
    first = points.orderBy("point_id").limit(k).collect()
    if len(first) < k:
        raise ValueError(f"only {len(first)} usable vectors for k = {k}")
    starting = [km.Centre(i, 0, tuple(r["coords"])) for i, r in enumerate(first, 1)]
    final = km.fit(points, starting, steps)[-1]
    km.assign(points, final).drop("distance").write.parquet(out_path)
    ids = spark.createDataFrame([(c.cluster_id,) for c in final], "cluster_id int")
    return ids.join(describe_clusters(spark.read.parquet(out_path)), "cluster_id", "left").select(
        "cluster_id", F.coalesce("n_vectors", F.lit(0)).alias("n_vectors"), "direction", "typical_id")


def load_history(spark: SparkSession, centres_dir: str) -> list[list[km.Centre]] | None:
    """Saved iterations under ``centres_dir``, or None when nothing is saved yet."""
    if not path_exists(spark, centres_dir):
        return None
    return km.history_from_frame(read_centres(spark, centres_dir))


def resume_kmeans(spark: SparkSession, points: DataFrame, starting: list[km.Centre],
                  steps: int, centres_dir: str) -> DataFrame:
    """Continue (or start) a run whose iterations are saved under ``centres_dir``.

    Each new iteration is saved before the next starts; the full history
    0..steps is returned.  A history already reaching ``steps`` is returned
    as saved.
    """
    history = load_history(spark, centres_dir)
    done = km.fit(points, starting, steps, history=history,
                  on_iteration=_save_iteration(spark, centres_dir))
    return km.history_frame(spark, done)


# --- reference SQL ----------------------------------------------------------

_DIM = pts.DIMENSION
_VALID_POINTS_SQL = """vp AS (
  SELECT DISTINCT point_id, coords FROM points
  WHERE coords IS NOT NULL AND len(coords) = 6 AND list_count(coords) = 6
    AND NOT list_bool_or(list_transform(coords, lambda x: isnan(x) OR isinf(x))))"""


def _assign_sql(name: str, centres: str) -> str:
    return f"""{name} AS (
  SELECT point_id, coords, cluster_id, distance FROM (
    SELECT p.point_id, p.coords, c.cluster_id, list_distance(p.coords, c.center) AS distance,
           row_number() OVER (PARTITION BY p.point_id
                              ORDER BY list_distance(p.coords, c.center), c.cluster_id) AS rn
    FROM vp p CROSS JOIN {centres} c) WHERE rn = 1)"""


def _kmeans_sql(steps: int) -> str:
    means = ", ".join(f"avg(coords[{i + 1}])" for i in range(_DIM))
    parts = [_VALID_POINTS_SQL,
             "c0 AS (SELECT 0 AS iteration, cluster_id, CAST(0 AS BIGINT) AS n_points, "
             "center FROM seed_centres)"]
    for i in range(1, steps + 1):
        parts.append(_assign_sql(f"a{i}", f"c{i - 1}"))
        parts.append(f"""m{i} AS (
  SELECT cluster_id, count(*) AS n, [{means}] AS center FROM a{i} GROUP BY cluster_id)""")
        parts.append(f"""c{i} AS (
  SELECT {i} AS iteration, c.cluster_id, coalesce(m.n, 0) AS n_points,
         coalesce(m.center, c.center) AS center
  FROM c{i - 1} c LEFT JOIN m{i} m ON c.cluster_id = m.cluster_id)""")
    parts.append(_assign_sql(f"a{steps + 1}", f"c{steps}"))
    return "WITH " + ",\n".join(parts) + "\n"


_KMEANS_SQL = _kmeans_sql(STEPS)

KMEANS_HISTORY_SQL = _KMEANS_SQL + " UNION ALL ".join(
    f"SELECT iteration, cluster_id, n_points, center FROM c{i}" for i in range(STEPS + 1))
KMEANS_LABELS_SQL = _KMEANS_SQL + f"SELECT point_id, cluster_id FROM a{STEPS + 1}"
KMEANS_LABELS_PREVIOUS_SQL = _KMEANS_SQL + f"SELECT point_id, cluster_id FROM a{STEPS}"
KMEANS_STEP_SQL = _kmeans_sql(1) + "SELECT cluster_id, n_points, center FROM c1"
CLUSTER_SSE_SQL = _KMEANS_SQL + " UNION ALL ".join(
    f"SELECT {i} AS iteration, (SELECT sum(d * d) FROM (SELECT min(list_distance("
    f"p.coords, c.center)) AS d FROM vp p CROSS JOIN c{i} c GROUP BY p.point_id)) AS sse"
    for i in range(STEPS + 1))
CENTRE_SHIFT_SQL = _KMEANS_SQL + " UNION ALL ".join(
    f"SELECT {i} AS iteration, b.cluster_id, list_distance(b.center, a.center) AS shift "
    f"FROM c{i} b JOIN c{i - 1} a ON a.cluster_id = b.cluster_id"
    for i in range(1, STEPS + 1))
NEAREST_CENTRE_SQL = ("WITH " + _VALID_POINTS_SQL + ",\n" + _assign_sql("a", "seed_centres")
                      + "\nSELECT point_id, cluster_id, distance FROM a")
POINT_CENTRE_DISTANCES_SQL = "WITH " + _VALID_POINTS_SQL + """
SELECT p.point_id, c.cluster_id, list_distance(p.coords, c.center) AS distance
FROM vp p CROSS JOIN seed_centres c
"""
HAMMING_DISTANCES_SQL = "WITH " + _VALID_POINTS_SQL + """
SELECT p.point_id, c.cluster_id,
  CAST(list_sum(list_transform(range(1, 7), lambda i:
    CASE WHEN (p.coords[i] > 0) <> (c.center[i] > 0) THEN 1 ELSE 0 END)) AS DOUBLE) AS distance
FROM vp p CROSS JOIN seed_centres c
"""
POINT_REJECTS_SQL = """
SELECT DISTINCT point_id, reason FROM (
  SELECT point_id, CASE
    WHEN coords IS NULL THEN 'null'
    WHEN len(coords) <> 6 THEN 'dimension'
    WHEN list_count(coords) < 6 THEN 'null_element'
    WHEN list_bool_or(list_transform(coords, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
  END AS reason FROM points)
WHERE reason IS NOT NULL
"""
