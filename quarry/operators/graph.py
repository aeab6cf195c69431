"""Friend-list graph operators.

A friend-list line is ``person, friend friend ...``: the person is the text
before the first comma (spaces and tabs trimmed), the friends the text after
it split at runs of spaces and tabs.  Names are exact strings.  Lists are
taken as given: a one-way friendship is not mirrored unless ``symmetric``
edges are asked for.  "Common friends" of ``a`` and ``b`` are the owners of
lists naming both.

Edges are deduplicated once; merging a person's lines across files is the
same ``distinct``.  Pair generation goes through ``lists_within_groups``,
which splits long lists into blocks so no task owns a popular list's
quadratic output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.pairs import lists_within_groups
from quarry.operators.ranking import top_k
from quarry.session import checkpoint_root

BLANKS = "[ \t]+"
#: People on more lists than this are dealt to tasks pair by pair.
POPULAR = 10_000
#: Pairs that a task combines in memory.
PAIRS_PER_TASK = 1_000_000


def _parsed(lines: DataFrame, col: str = "line") -> DataFrame:
    line = F.col(col)
    person = F.trim(F.substring_index(line, ",", 1), F.lit(" \t"))
    rest = F.substr(line, F.instr(line, ",") + 1)
    return (lines.where(F.instr(line, ",") > 0)
            .withColumn("person", person)
            .where(F.col("person") != "")
            .withColumn("friends", F.array_distinct(F.filter(
                F.split(rest, BLANKS), lambda f: (f != "") & (f != F.col("person"))))))


def line_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """``person, friend`` per listed friend of every line, repeats kept."""
    return _parsed(lines, col).select("person", F.explode("friends").alias("friend"))


def friend_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct directed ``person, friend`` edges over all lines and files."""
    return line_edges(lines, col).distinct()


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """``edges`` plus every reverse edge, distinct.

    Both directions are made after the shuffle, from one row per friendship.
    """
    sides = F.sort_array(F.array("person", "friend"))
    friendships = edges.select(sides[0].alias("a"), sides[1].alias("b")).distinct()
    both = F.array(F.struct(F.col("a").alias("person"), F.col("b").alias("friend")),
                   F.struct(F.col("b").alias("person"), F.col("a").alias("friend")))
    return friendships.select(F.inline(F.array_distinct(both)))


def adjacency(edges: DataFrame) -> DataFrame:
    """``person, friends, n_friends``: each person's sorted, merged list."""
    return (edges.groupBy("person")
            .agg(F.sort_array(F.collect_list("friend")).alias("friends"))
            .withColumn("n_friends", F.size("friends").cast("bigint")))


def _dealt(rows: DataFrame, members: DataFrame, n_pairs: int, in_order: bool = False) -> DataFrame:
    """``rows`` (person_a, others, ...) dealt by person, with one ``person_b`` per row.

    A person's partners travel as lists and become single rows only in the task
    that combines them. The lists travel as JSON text, which takes about half
    the room of an array in a shuffle. People on very many lists are dealt pair
    by pair, so none of them fills a task: ``part`` is then the partner, else
    empty. Equal pairs always meet, and ``in_order`` deals ranges, first by
    person_a, then by person_b. Tasks are many enough to sort their pairs in
    memory.
    """
    popular = (members.groupBy(F.col("friend").alias("person_a")).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > POPULAR).select("person_a", F.lit(True).alias("_popular")))
    single = F.transform("others", lambda b: F.struct(b.alias("part"), F.array(b).alias("others")))
    whole = F.array(F.struct(F.lit("").alias("part"), F.col("others").alias("others")))
    kept = [c for c in rows.columns if c != "others"]
    rows = (rows.where(F.size("others") > 0).join(F.broadcast(popular), "person_a", "left")
            .select(*kept, F.inline(F.when(F.col("_popular"), single).otherwise(whole)))
            .withColumn("others", F.to_json("others")))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_pairs // PAIRS_PER_TASK))
    deal = rows.repartitionByRange if in_order else rows.repartition
    return deal(tasks, "person_a", "part").select(
        *kept, "part", F.explode(F.from_json("others", "array<string>")).alias("person_b"))


def _number_of_pairs(members: DataFrame, *group: str) -> int:
    """How many unordered pairs the groups hold together."""
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    return int(sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0)


def _later(lists: DataFrame) -> DataFrame:
    """``person_a, owner, others``: everyone on a list with those who sort after them."""
    return (lists.select(F.col("person").alias("owner"), F.explode("these").alias("person_a"), "those")
            .select("person_a", "owner",
                    F.filter("those", lambda b: b > F.col("person_a")).alias("others")))


def owner_pairs(edges: DataFrame, in_order: bool = False) -> DataFrame:
    """``person_a, part, person_b, owner`` for every two people on one owner's merged list.

    Rows of a pair are in one task; ``part`` depends on the pair alone.
    """
    lists = lists_within_groups(edges, ["person"], "friend")
    return _dealt(_later(lists), edges, _number_of_pairs(edges, "person"), in_order)


def collect_owners(pairs: DataFrame) -> DataFrame:
    """``person_a, part, person_b, common``: the sorted distinct owners per pair."""
    return (pairs.groupBy("person_a", "part", "person_b")
            .agg(F.sort_array(F.collect_set("owner")).alias("common")))


def common_friends(edges: DataFrame, in_order: bool = False) -> DataFrame:
    """Common friends of every pair named together in some merged list.

    ``in_order`` sorts the pairs by person_a, then person_b.
    """
    found = collect_owners(owner_pairs(edges, in_order))
    if in_order:
        found = found.orderBy("person_a", "part", "person_b")
    return found.select("person_a", "person_b", "common")


def common_friends_by_line(lines: DataFrame, col: str = "line",
                           line_key: tuple[str, ...] = ("source", "line_no")) -> DataFrame:
    """Common friends pairing each line on its own, without merging lines.

    ``line_key`` names the columns that identify a line.
    """
    members = (_parsed(lines, col)
               .select(*line_key, "person", F.size("friends").alias("_n"),
                       F.explode("friends").alias("friend")))
    group = [*line_key, "person"]
    lists = lists_within_groups(members, group, "friend", size_col="_n")
    pairs = _dealt(_later(lists), members, _number_of_pairs(members, *group))
    return collect_owners(pairs).select("person_a", "person_b", "common")


def pair_counts(edges: DataFrame) -> DataFrame:
    """``person_a, person_b, n_common``: the number of owners per pair."""
    # Each (owner, a, b) appears once because edges are distinct.
    return (owner_pairs(edges).groupBy("person_a", "part", "person_b")
            .agg(F.count(F.lit(1)).alias("n_common"))
            .select("person_a", "person_b", "n_common"))


def top_common_pairs(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs with the most common friends."""
    order = [F.col("n_common").desc(), F.col("person_a"), F.col("person_b")]
    return top_k(pair_counts(edges), order, k).select("rank", "person_a", "person_b",
                                                      "n_common")


def one_way(edges: DataFrame) -> DataFrame:
    """Edges whose reverse edge is not listed."""
    reverse = edges.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    return edges.join(reverse, ["person", "friend"], "left_anti")


def friend_counts(edges: DataFrame) -> DataFrame:
    """``person, n_friends, n_listed_by`` for everyone named in an edge.

    One aggregation over the edges seen from both ends; no join.
    """
    out = edges.select("person", F.lit(1).alias("o"), F.lit(0).alias("i"))
    inc = edges.select(F.col("friend").alias("person"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    return (out.unionByName(inc).groupBy("person")
            .agg(F.sum("o").cast("bigint").alias("n_friends"),
                 F.sum("i").cast("bigint").alias("n_listed_by")))


def recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` people per person, not yet listed, by number of common friends.

    Everyone on a list is sent the whole list, and their own list marked as
    listed, so one shuffle serves to count candidates and to drop those listed.
    The per-person limit plans as a partial group limit before its shuffle.
    """
    lists = lists_within_groups(edges, ["person"], "friend")
    met = (lists.select(F.explode("these").alias("person_a"), "those")
           .select("person_a", F.lit(False).alias("listed"),
                   F.filter("those", lambda b: b != F.col("person_a")).alias("others")))
    own = edges.select(F.col("person").alias("person_a"), F.lit(True).alias("listed"),
                       F.array("friend").alias("others"))
    fresh = (_dealt(met.unionByName(own), edges, 2 * _number_of_pairs(edges, "person"))
             .groupBy("person_a", "part", "person_b")
             .agg(F.count(F.lit(1)).alias("n_common"), F.max("listed").alias("listed"))
             .where(~F.col("listed"))
             .select(F.col("person_a").alias("person"), F.col("person_b").alias("candidate"),
                     "n_common"))
    order = Window.partitionBy("person").orderBy(F.col("n_common").desc(), F.col("candidate"))
    return (fresh.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("person", "rank", "candidate", "n_common"))


def lists_in_place(edges: DataFrame) -> DataFrame:
    """``edges`` kept in memory or on disk, with everyone's friends in one task."""
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // PAIRS_PER_TASK))
    return edges.repartition(tasks, "person").sortWithinPartitions("person").persist()


def passed_on(lists: DataFrame, scores: DataFrame) -> DataFrame:
    """``person, received``: the sum of what people get from everyone who lists them."""
    passed = scores.where(F.col("n_friends") > 0).select(
        "person", (F.col("score") / F.col("n_friends")).alias("part"))
    return (lists.join(passed, "person")
            .groupBy(F.col("friend").alias("person")).agg(F.sum("part").alias("received")))


def influence(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """``person, score, n_listed_by``: PageRank after exactly ``steps`` steps.

    Everyone passes their score on in equal parts to the people they list;
    the score of people who list nobody goes to all alike. Scores are stored
    after each step, so plans stay short and a lost executor costs one step.
    The lists are dealt to tasks once and stay there; a task adds up what it
    passes on to a person before that travels.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("person", "friend").checkpoint(eager=True)
    people = friend_counts(edges).checkpoint(eager=True)
    n = people.count()
    lists = lists_in_place(edges)
    scores = people.withColumn("score", F.lit(1.0 / max(n, 1)))
    idle = F.sum(F.when(F.col("n_friends") == 0, F.col("score")))
    for _ in range(steps if n else 0):
        spread = scores.agg(idle).first()[0] or 0.0
        received = passed_on(lists, scores)
        score = (1 - damping + damping * spread) / n + damping * F.coalesce("received", F.lit(0.0))
        scores = (people.join(received, "person", "left")
                  .select("person", "n_friends", "n_listed_by", score.alias("score"))
                  .checkpoint(eager=True))
    lists.unpersist()
    return scores.select("person", "score", "n_listed_by")


def friend_circles(edges: DataFrame) -> DataFrame:
    """``person, n_friends, n_links, share``: how many of a person's friends are friends.

    Every listing counts as mutual. Each friendship points from the person
    with fewer friends to the one with more. A triangle then starts at one
    corner only, and nobody points to more people than the square root of twice
    the number of friendships, so popular people need no large task.
    """
    checkpoint_root(edges.sparkSession)
    mutual = symmetric_edges(edges).checkpoint(eager=True)
    counts = mutual.groupBy("person").agg(F.count(F.lit(1)).alias("n_friends"))
    place = F.struct("n_friends", "person")
    placed = mutual.join(counts.select("person", place.alias("a")), "person").join(
        counts.select(F.col("person").alias("friend"), place.alias("b")), "friend")
    arrows = placed.where(F.col("a") < F.col("b")).select("a", "b").checkpoint(eager=True)
    corners = arrows.join(arrows.select("a", F.col("b").alias("c")), "a").where(F.col("b") < F.col("c"))
    closing = arrows.select(F.col("a").alias("b"), F.col("b").alias("c"))
    links = (corners.join(closing, ["b", "c"])
             .select(F.explode(F.array("a.person", "b.person", "c.person")).alias("person"))
             .groupBy("person").agg(F.count(F.lit(1)).alias("n_links")))
    pairs = F.col("n_friends") * (F.col("n_friends") - 1) / 2
    return (counts.join(links, "person", "left")
            .select("person", "n_friends", F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("share", F.try_divide("n_links", pairs)))
