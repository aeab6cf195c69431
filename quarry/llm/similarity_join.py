"""Link documents whose sets of word shingles are nearly equal, and group them.

Two sets link when their Jaccard similarity is at least 3/4. Candidates come
from PartEnum signatures: sets are banded by size; for each band the domain of
shingles is partitioned at random, and a signature is what a set has in one
part. Two similar sets differ in few shingles, so many parts are free of
differences and there the two share their signatures.

Equal sets form one class. Classes that share a signature are first compared
with the hub of the group, the class that shares most signatures, and every
comparison is exact. The hub then leaves, and the groups that still hold
unconnected classes choose another, until a round connects hardly anything new.
This connects large families with work that grows with their rows. In the groups
that are still open, every two unconnected classes are then compared, so no
link between classes that share a signature stays unseen. Outlines of the sets
rule out most of these pairs before their texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.rows import column, hash_slot, likely, map_batches, stored
from quarry.llm.shingles import mix, shingle_hashes
from quarry.operators.pairs import pairs_within_groups
from quarry.sources.tables import read_table

#: Shingles that the union of two sets has in a part, on average.
PART = 5
#: Signatures per set and band.
SIGNATURES = 56
#: 64-bit words in the outline of a set.
OUTLINE = 8
#: Members of a group that meet those of another block in one task.
BLOCK = 256
#: A round of hubs that finds no more links than this is the last.
FEW_LINKS = 256


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a set of distinct shingle hashes, for its own and the next size band.

    Sizes of similar sets differ by a third at most, so they lie in the same
    band or in neighbouring ones, and either way share one.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    band = int(math.log(size) / math.log(4 / 3) + 1e-9)
    found = []
    for tag in (band, band + 1):
        parts = max(round((4 / 3) ** tag * 8 / 7 / PART), 4)
        rounds = -(-SIGNATURES // parts) if parts < SIGNATURES else 1
        least = 1 if parts < 8 else 2
        for r in range(rounds):
            scattered = mix(shingles, 1000 * tag + r + 1)
            part = (scattered >> np.uint64(33)) % np.uint64(parts)
            if parts > SIGNATURES:
                chosen = part < SIGNATURES
                scattered, part = scattered[chosen], part[chosen]
            part = part.astype(np.int64)
            n = min(parts, SIGNATURES)
            total = np.zeros(n, np.uint64)
            np.add.at(total, part, mix(scattered, 7))
            full = np.bincount(part, minlength=n) >= least
            places = np.flatnonzero(full).astype(np.uint64)
            found.append(mix(total[full] + places, 1000 * tag + r + 501))
    return np.concatenate(found)


def _set_key(shingles: np.ndarray) -> int:
    return int(np.sum(mix(shingles, 3)) + np.uint64(len(shingles))) - 2 ** 63


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and signatures of every set; a task signs equal sets only once."""
    known: set[int] = set()
    for batch in batches:
        sets = [np.unique(h) for h in shingle_hashes(batch.column(1))]
        keys, signed = [_set_key(s) if len(s) else None for s in sets], []
        for key, own in zip(keys, sets):
            signed.append(signatures(own if key not in known else own[:0]).view(np.int64))
            known.add(key)
        offsets = np.cumsum([0, *map(len, signed)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(keys, pa.int64()),
             pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *signed]))],
            names=["id", "text_key", "n_shingles", "set_key", "signatures"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of distinct values have a Jaccard similarity of 3/4 or more."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 4 * shared >= 3 * (len(a) + len(b) - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(shingle_hashes(batch.column(2)), shingle_hashes(batch.column(3)))
        linked = [similar(np.unique(a), np.unique(b)) for a, b in pairs]
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def outline(shingles: np.ndarray) -> np.ndarray:
    """For each of the places that shingles are scattered to, whether it gets an odd number.

    Outlines of two sets differ in no more places than the sets in shingles.
    """
    places = (mix(shingles, 11) % np.uint64(64 * OUTLINE)).astype(np.int64)
    odd = np.bincount(places, minlength=64 * OUTLINE) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(h) for h in shingle_hashes(batch.column(1))]
        outlines = np.concatenate([np.empty(0, np.int64), *map(outline, sets)])
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * OUTLINE
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(offsets, outlines)], names=["set_key", "size", "outline"])


def _exact_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose texts are similar."""
    pairs = stored(texts.sparkSession, pairs, "pairs")
    hubs = likely(texts.select(F.col("set_key").alias("b"), F.col("text").alias("b_text")),
                  pairs, hash_slot("b"))
    members = likely(texts.select(F.col("set_key").alias("a"), F.col("text").alias("a_text")),
                     pairs, hash_slot("a"))
    return (pairs.join(hubs, "b").join(members, "a").select("a", "b", "a_text", "b_text")
            .mapInArrow(_verify, "a long, b long"))


def _candidates(described: DataFrame) -> DataFrame:
    """Rows (signature, set_key, weight) of every signature that several classes share.

    ``weight`` is the number of signatures that a class shares. Signatures with
    the same classes are merged into one.
    """
    signed = described.select(F.explode("signatures").alias("signature"), "set_key")
    group = Window.partitionBy("signature")
    shared = (signed.withColumn("least", F.min("set_key").over(group))
              .withColumn("most", F.max("set_key").over(group))
              .where(F.col("least") < F.col("most")).select("signature", "set_key").distinct())
    merged = (shared.select(_content(group).alias("signature"), "set_key")
              .groupBy("signature", "set_key").agg(F.count(F.lit(1)).alias("merged")))
    return merged.select("signature", "set_key",
                         F.sum("merged").over(Window.partitionBy("set_key")).alias("weight"))


def _content(group: WindowSpec) -> Column:
    """A number that tells which classes a group has; groups with the same classes share it."""
    return F.xxhash64(F.bit_xor(F.xxhash64("set_key")).over(group), F.count(F.lit(1)).over(group))


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column of every row, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included. A null or blank text has no shingles and is linked
    with nothing. Rows with equal texts are linked. A pair at the limit of
    similarity is missed by its signatures about once in ten million.
    """
    spark = docs.sparkSession
    picked = docs.select(column(id_col).alias("id"), column(text_col).alias("text"),
                         F.xxhash64(column(text_col)).alias("text_key"))
    kind = picked.schema["id"].dataType.simpleString()
    described = stored(spark, map_batches(
        picked, _describe,
        f"id {kind}, text_key long, n_shingles long, set_key long, signatures array<long>"),
        "shingle-sets")
    classes = (described.where(F.col("set_key").isNotNull())
               .groupBy("set_key").agg(
                   F.min("id").alias("first_id"),
                   F.coalesce(F.min_by("text_key", "id"), F.min("text_key")).alias("first_text")))
    members = stored(spark, _candidates(described), "signature-groups")
    central = members.select("set_key").distinct()
    # Ids can be null or repeated, so the text itself tells which row belongs to the class.
    involved = stored(spark, classes.join(central, "set_key")
                      .select("set_key", F.xxhash64("first_id", "first_text").alias("row_key")),
                      "involved-classes")
    rows = picked.select(F.xxhash64("id", "text_key").alias("row_key"), "text")
    texts = stored(spark, likely(rows, involved, hash_slot("row_key")).join(involved, "row_key")
                   .dropDuplicates(["row_key", "set_key"]).select("set_key", "text"),
                   "involved-texts")

    components = _connected(members, texts)
    return _labelled(described, classes, components).withColumnRenamed("id", id_col)


def _connected(members: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Components of the similar classes that share a signature; None if no two are similar."""
    links, components = None, None
    while True:
        hub = F.max(F.struct("weight", "set_key")).over(Window.partitionBy("signature"))
        members = members.withColumn("hub", hub["set_key"]).where(F.col("set_key") != F.col("hub"))
        pairs = members.select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
        if components is not None:
            pairs = _apart(pairs, components)
        found = stored(texts.sparkSession, _exact_links(pairs, texts), "links")
        links = found if links is None else links.unionAll(found)
        if found.count() <= FEW_LINKS:
            break
        components = connected_components(links)
        members = stored(texts.sparkSession, _unconnected(members.drop("hub"), components),
                         "open-groups")
    last = stored(texts.sparkSession,
                  _exact_links(_open_pairs(members, components, texts), texts), "last-links")
    if found.isEmpty() and last.isEmpty():
        return components
    return connected_components(links.unionAll(last))


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose two classes are not connected yet."""
    a = components.select(F.col("node").alias("a"), F.col("component").alias("a_part"))
    b = components.select(F.col("node").alias("b"), F.col("component").alias("b_part"))
    same = F.coalesce("a_part", "a") == F.coalesce("b_part", "b")
    return pairs.join(a, "a", "left").join(b, "b", "left").where(~same).select("a", "b")


def _unconnected(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Members of the signature groups that hold more than one component.

    ``part`` is the component of a member, and ``members`` counts its group.
    Of groups with the same members only one is kept.
    """
    placed = members.select("signature", "set_key", "weight")
    if components is None:
        placed = placed.withColumn("part", F.col("set_key"))
    else:
        placed = (placed.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
                  .withColumn("part", F.coalesce("component", "set_key")).drop("component"))
    group = Window.partitionBy("signature")
    return (placed.withColumn("members", F.count(F.lit(1)).over(group))
            .withColumn("least", F.min("part").over(group)).withColumn("most", F.max("part").over(group))
            .withColumn("signature", _content(group)).where(F.col("least") < F.col("most"))
            .drop("least", "most").dropDuplicates(["signature", "set_key"]))


def _open_pairs(members: DataFrame, components: DataFrame | None, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of unconnected classes in a group, but those whose outlines differ too much.

    Sets of similarity 3/4 differ in at most a seventh of their sizes' sum.
    """
    # A class has a bounded number of signatures, so its groups fit into one row.
    classes = stored(texts.sparkSession, _unconnected(members, components).groupBy("set_key", "part")
                     .agg(F.collect_list(F.struct("signature", "members")).alias("groups")), "last-groups")
    outlines = (likely(texts, classes, hash_slot("set_key"))
                .join(classes.select("set_key"), "set_key", "left_semi")
                .select("set_key", "text")
                .mapInArrow(_outlines, "set_key long, size long, outline array<long>"))
    described = classes.join(outlines, "set_key").select(
        F.struct("set_key", "part", "size", "outline").alias("member"), F.inline("groups"))
    a, b = F.col("a"), F.col("b")
    apart = sum(F.bit_count(a["outline"][i].bitwiseXOR(b["outline"][i])) for i in range(OUTLINE))
    most = a["size"] + b["size"]
    return (pairs_within_groups(described, ["signature"], "member", "members", BLOCK)
            .where((a["part"] != b["part"]) & (7 * F.abs(a["size"] - b["size"]) <= most)
                   & (7 * apart <= most))
            .select(a["set_key"].alias("a"), b["set_key"].alias("b")).distinct())


def _labelled(described: DataFrame, classes: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        firsts = classes
    else:
        placed = classes.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
        placed = placed.withColumn("component", F.coalesce("component", "set_key"))
        smallest = placed.groupBy("component").agg(F.min("first_id").alias("smallest"))
        firsts = placed.join(smallest, "component").select(
            "set_key", F.col("smallest").alias("first_id"))
    return described.select("id", "n_shingles", "set_key").join(firsts, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("first_id", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of every document and the group of near duplicates it belongs to."""
    return group_similar(read_table(spark, data_dir, "documents").select("doc_id", "text"))
