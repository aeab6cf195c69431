"""Friend-list jobs over the ``friend_lines`` table, or over list files."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.session import checkpoint_root
from quarry.sources.sinks import write_pair_lists
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_lines")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.friend_edges(_lines(spark, data_dir))


def _stored(edges: DataFrame) -> DataFrame:
    """``edges`` computed once and written to the shared checkpoint folder.

    Pair generation reads the edges several times (group sizes, frequent
    owners, both sides of the self-join, the listed-friend filter); reading
    a stored copy avoids parsing the lines and de-duplicating them again in
    every branch, and a lost executor does not send the job back to the raw
    lines.
    """
    checkpoint_root(edges.sparkSession)
    return edges.checkpoint(eager=True)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed person-friend edges of all lists."""
    return _edges(spark, data_dir)


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each person's friends are friends with each other."""
    return graph.friend_circles(_edges(spark, data_dir))


def friend_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's merged, sorted friend list."""
    return graph.adjacency(_edges(spark, data_dir))


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of lists naming both people, for every pair named together."""
    return graph.common_friends(_stored(_edges(spark, data_dir)))


def common_friends_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common friends after mirroring every listed friendship."""
    return graph.common_friends(_stored(graph.symmetric_edges(_edges(spark, data_dir))))


def common_friends_unmerged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common friends pairing each line on its own."""
    return graph.common_friends_by_line(_lines(spark, data_dir))


def one_way_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships listed by one side only."""
    return graph.one_way(_edges(spark, data_dir))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends listed and times listed, for everyone named in an edge."""
    return graph.friend_counts(_edges(spark, data_dir))


def top_common_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pairs with the most common friends."""
    return graph.top_common_pairs(_stored(_edges(spark, data_dir)), 100)


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten not-yet-listed people per person, by common friends."""
    return graph.recommendations(_stored(_edges(spark, data_dir)), 10)


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of everyone named in a friend list, after 20 steps."""
    return graph.influence(_edges(spark, data_dir))


def read_friend_lines(spark: SparkSession, input_path: str | list[str]) -> DataFrame:
    """Friend lists from a Parquet table (``line`` column) or from text files.

    A directory of list files is read as one input.
    """
    paths = [input_path] if isinstance(input_path, str) else input_path
    if all(p.rstrip("/").endswith(".parquet") for p in paths):
        return spark.read.parquet(*paths).select("line")
    return spark.read.text(paths).withColumnRenamed("value", "line")


def friend_edges_job(spark: SparkSession, input_path: str | list[str],
                     output_path: str) -> dict:
    """Read every list file as one input and write the distinct edges as Parquet.

    Returns the number of lines read.
    """
    seen = Observation("friend_lines")
    lines = read_friend_lines(spark, input_path).observe(
        seen, F.count(F.lit(1)).alias("lines_read"))
    graph.friend_edges(lines).write.mode("overwrite").parquet(output_path)
    return dict(seen.get)


def common_friends_job(spark: SparkSession, input_path: str | list[str], output_path: str,
                       merged_path: str, symmetric: bool = False,
                       compression: str | None = None) -> dict:
    """Common friends from list files, with merged lists saved between stages.

    Stage one merges every person's lines and writes the merged lists to
    ``merged_path`` in long form: one ``person, friend`` row per listed
    friend, de-duplicated and sorted by person then friend.  No list is
    gathered into one row, so a person listing a large share of all names
    does not become one huge record.  Stage two reads the lists back, pairs
    them and writes ``[a,b]<TAB>[x,y]`` lines ordered by a then b, in files
    packed by ``compression`` if given.  Returns the number of lines read.
    """
    seen = Observation("friend_lines")
    lines = read_friend_lines(spark, input_path).observe(
        seen, F.count(F.lit(1)).alias("lines_read"))
    edges = graph.friend_edges(lines)
    if symmetric:
        edges = graph.symmetric_edges(edges)
    edges.orderBy("person", "friend").write.mode("overwrite").parquet(merged_path)
    pairs = graph.common_friends(read_merged_lists(spark, merged_path), in_order=True)
    write_pair_lists(pairs, output_path, in_order=True, compression=compression)
    return dict(seen.get)


def read_pair_lines(spark: SparkSession, path: str) -> DataFrame:
    """``position, line`` of the pair lists written by ``common_friends_job``, in file order.

    Lines are numbered within their file, after the lines of the files before.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    # One small row per file.
    sizes = sorted(lines.groupBy("file").agg(F.count(F.lit(1)).alias("n")).collect())
    before = [0, *accumulate(row["n"] for row in sizes)]
    starts = spark.createDataFrame([(row["file"], n) for row, n in zip(sizes, before)],
                                   "file string, before bigint")
    place = F.row_number().over(Window.partitionBy("before").orderBy("split", "place"))
    return (lines.join(F.broadcast(starts), "file").drop("file")
            .select((F.col("before") + place).alias("position"), "line"))


def read_merged_lists(spark: SparkSession, merged_path: str) -> DataFrame:
    """The ``person, friend`` rows saved by ``common_friends_job``."""
    return spark.read.parquet(merged_path).select("person", "friend")


# --- reference SQL ----------------------------------------------------------

_PARSED_SQL = r"""
WITH p AS (
  SELECT source, line_no, trim(split_part(line, ',', 1), ' ' || chr(9)) AS person,
         substr(line, instr(line, ',') + 1) AS rest
  FROM friend_lines WHERE instr(line, ',') > 0),
lf AS (
  SELECT DISTINCT source, line_no, person, friend FROM (
    SELECT source, line_no, person, unnest(string_split_regex(rest, '[ \t]+')) AS friend
    FROM p WHERE person <> '')
  WHERE friend <> '' AND friend <> person),
e0 AS (SELECT DISTINCT person, friend FROM lf)
"""

_EDGES_SQL = _PARSED_SQL + ", e AS (SELECT * FROM e0)\n"
_SYMMETRIC_EDGES_SQL = _PARSED_SQL + """, e AS (
  SELECT person, friend FROM e0 UNION SELECT friend AS person, person AS friend FROM e0)
"""

_PAIRS_SQL = """, pairs AS (
  SELECT l.friend AS person_a, r.friend AS person_b, l.person AS owner
  FROM e l JOIN e r ON l.person = r.person AND l.friend < r.friend)
"""

_COMMON_SQL = """
SELECT person_a, person_b, list_sort(list(DISTINCT owner)) AS common
FROM pairs GROUP BY person_a, person_b
"""

FRIEND_EDGES_SQL = _EDGES_SQL + "SELECT person, friend FROM e"
FRIEND_ADJACENCY_SQL = _EDGES_SQL + """
SELECT person, list_sort(list(friend)) AS friends, count(*) AS n_friends
FROM e GROUP BY person
"""
COMMON_FRIENDS_SQL = _EDGES_SQL + _PAIRS_SQL + _COMMON_SQL
COMMON_FRIENDS_SYMMETRIC_SQL = _SYMMETRIC_EDGES_SQL + _PAIRS_SQL + _COMMON_SQL
COMMON_FRIENDS_UNMERGED_SQL = _EDGES_SQL + """, pairs AS (
  SELECT l.friend AS person_a, r.friend AS person_b, l.person AS owner
  FROM lf l JOIN lf r ON l.source = r.source AND l.line_no = r.line_no
   AND l.friend < r.friend)
""" + _COMMON_SQL
ONE_WAY_FRIENDSHIPS_SQL = _EDGES_SQL + """
SELECT person, friend FROM e
WHERE NOT EXISTS (SELECT 1 FROM e r WHERE r.person = e.friend AND r.friend = e.person)
"""
FRIEND_COUNTS_SQL = _EDGES_SQL + """
SELECT person, CAST(sum(o) AS BIGINT) AS n_friends, CAST(sum(i) AS BIGINT) AS n_listed_by
FROM (SELECT person, 1 AS o, 0 AS i FROM e UNION ALL SELECT friend, 0, 1 FROM e)
GROUP BY person
"""
_COUNTS_SQL = """, counts AS (
  SELECT person_a, person_b, count(*) AS n_common FROM pairs GROUP BY person_a, person_b)
"""
TOP_COMMON_FRIEND_PAIRS_SQL = _EDGES_SQL + _PAIRS_SQL + _COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_common DESC, person_a, person_b) AS INTEGER) AS rank,
       person_a, person_b, n_common
FROM counts ORDER BY n_common DESC, person_a, person_b LIMIT 100
"""
FRIEND_RECOMMENDATIONS_SQL = _EDGES_SQL + _PAIRS_SQL + _COUNTS_SQL + """, both_ways AS (
  SELECT person_a AS person, person_b AS candidate, n_common FROM counts
  UNION ALL SELECT person_b, person_a, n_common FROM counts),
fresh AS (
  SELECT * FROM both_ways b
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.person = b.person AND e.friend = b.candidate))
SELECT person, rank, candidate, n_common FROM (
  SELECT person, candidate, n_common, CAST(row_number() OVER (
    PARTITION BY person ORDER BY n_common DESC, candidate) AS INTEGER) AS rank
  FROM fresh) WHERE rank <= 10
"""

FRIEND_CIRCLES_SQL = _SYMMETRIC_EDGES_SQL + """,
f AS (SELECT person, count(*) AS n_friends FROM e GROUP BY person),
t AS (SELECT x.person, count(*) AS n_links FROM e x
      JOIN e y ON x.person = y.person AND x.friend < y.friend
      JOIN e z ON z.person = x.friend AND z.friend = y.friend GROUP BY x.person)
SELECT person, n_friends, coalesce(n_links, 0) AS n_links,
       CASE WHEN n_friends > 1 THEN coalesce(n_links, 0) / (n_friends * (n_friends - 1) / 2) END AS share
FROM f LEFT JOIN t USING (person)
"""
