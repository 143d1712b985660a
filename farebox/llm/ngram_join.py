"""Documents with nearly the same word shingles, by a grouped prefix join.

If two sets are similar enough they share one of their rarest few shingles, their prefixes.
Documents with the same prefix and size form a group, and only groups whose prefixes meet are
compared.  A first round compares every group with the most typical group of each shingle and
joins what is similar into components.  A second round expands the groups and compares all pairs
of members that share a prefix shingle, could be similar by their sizes and places, and are not in
one component yet.  So no link between components is missed, and a large group of near copies
costs about one comparison for each member, not one for each pair.  Where many sets that are not
linked share a shingle, the join itself compares short outlines, so that it only returns pairs that
may well be similar.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.presence import maybe_held, presence
from farebox.llm.text import stored
from farebox.llm.words import WordHasher, mix, windows

WIDTH = 5
PERCENT = 75
ROWS = 500
#: Shingles are counted in this many slots, whatever the size of the corpus.
COUNT_BITS = 20
SLICES = 64
#: Postings of a shingle are split so that each part holds about this many documents.
PART_DOCUMENTS = 100_000
#: Shingles that more sets than this share are joined with a look at the sets' marks.
CROWD = 16
#: A set's marks are this many 64-bit numbers.
MARKS = 8


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, and one without words has none."""
    found = np.sort(windows(words, min(WIDTH, len(words)))) if len(words) else words
    return found[np.diff(found, prepend=~found[:1]) != 0]


def _sets(whole: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hasher = WordHasher(lower=True)
    for batch in whole:
        for part in (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS)):
            yield part, [shingle_set(words) for _, words, _, _ in hasher.texts(part["text"])]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each slot, over all documents."""
    size = (1 << COUNT_BITS) // SLICES

    def count(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for _, sets in _sets(whole):
            counts += np.bincount(_slots(np.concatenate(sets)), minlength=len(counts))
        parts = [zlib.compress(part.astype(np.uint32).tobytes(), 1) for part in counts.reshape(SLICES, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in whole:
            for k, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    found = docs.select("text").mapInArrow(count, "slice int, counts binary").repartition("slice").mapInArrow(add, "slice int, counts binary")
    counts = np.zeros((SLICES, size), np.int64)
    for k, own in found.collect():
        counts[k] = np.frombuffer(own, np.int64)
    return counts.ravel()


def _outline(shingles: np.ndarray) -> bytes:
    """One bit or more for each shingle; two outlines differ in no more bits than the sets do in shingles."""
    bits = max(64, 1 << int(len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _marks(shingles: np.ndarray) -> np.ndarray:
    """An outline of fixed length, as numbers that Spark can compare."""
    slots = (shingles >> np.uint64(20) & np.uint64(64 * MARKS - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=64 * MARKS) & 1, bitorder="little").view(np.int64)


def _differing_bits(a: bytes, b: bytes) -> int:
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def document_sets(docs: DataFrame) -> DataFrame:
    """For each document: n, its set's hash `same`, its outline and marks, its prefix, the hash `group` of prefix and size, and `parts`."""
    counts = shingle_counts(docs)
    usual = max(float(np.median(counts)), 1.0)
    rarity = np.floor(4 * np.log2(np.maximum(counts / usual, 1))).astype(np.uint8)
    split = {int(slot): int(counts[slot] // PART_DOCUMENTS) + 1 for slot in np.flatnonzero((counts > PART_DOCUMENTS) & (counts > 4 * usual))}

    def describe(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(whole):
            same, outlines, marks, prefixes, groups, parts = [], [], [], [], [], []
            for shingles in sets:
                slots = _slots(shingles)
                order = np.lexsort((shingles, rarity[slots]))[: len(shingles) + 1 + -PERCENT * len(shingles) // 100]
                prefix = shingles[order]
                size = np.uint64(len(shingles))
                same.append(mix(shingles, 1).sum(dtype=np.uint64) + size)
                groups.append(mix(prefix + np.arange(len(prefix), dtype=np.uint64), 2).sum(dtype=np.uint64) + size)
                outlines.append(_outline(shingles))
                marks.append(_marks(shingles))
                prefixes.append(prefix)
                parts.append([split.get(s, 1) for s in slots[order].tolist()] if split else [])
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(np.array(same, np.uint64).view(np.int64)), pa.array(outlines, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * MARKS, np.concatenate(marks)),
                    pa.ListArray.from_arrays(ends, np.concatenate(prefixes).view(np.int64)), pa.array(np.array(groups, np.uint64).view(np.int64)), pa.array(parts, pa.list_(pa.int32())),
                ],
                ["doc_id", "n", "same", "outline", "marks", "prefix", "group", "parts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n long, same long, outline binary, marks array<long>, prefix array<long>, group long, parts array<int>")


def _near(n: Column, m: Column) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT


def _sketch(side: str, source: str = "") -> list[Column]:
    """What `similar_pairs` needs to know of one side of a pair: set hash, size, outline and a document that has the set."""
    return [F.col(f"{source}same").alias(side), *(F.col(f"{source}{c}").alias(f"{c}_{side}") for c in ("n", "outline", "owner"))]


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set hashes whose sets are similar enough; outlines rule out most before sets are compared."""

    def possible(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole:
            rows = zip(*(batch[c].to_pylist() for c in ("n_a", "n_b", "outline_a", "outline_b")))
            # Sets of n and m shingles with the least overlap allowed differ in (n + m) * (100 - p) / (100 + p).
            held = [_differing_bits(x, y) * (100 + PERCENT) <= (n + m) * (100 - PERCENT) for n, m, x, y in rows]
            yield batch.select(["a", "b", "owner_a", "owner_b"]).filter(pa.array(held, pa.bool_()))

    kind = pairs.schema["owner_a"].dataType.simpleString()
    left = stored(pairs.where(_near(F.col("n_a"), F.col("n_b"))).mapInArrow(possible, f"a long, b long, owner_a {kind}, owner_b {kind}"))
    ids = left.select(F.explode(F.array("owner_a", "owner_b")).alias("owner")).select(F.xxhash64("owner").alias("id"))
    owners, wanted = presence(ids, "id"), presence(left.select(F.explode(F.array("a", "b")).alias("same")), "same")

    def find(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(b.filter(pa.array(maybe_held(owners, b["id"].to_numpy()))) for b in whole):
            same = np.array([mix(s, 1).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64).view(np.int64)
            held = np.flatnonzero(maybe_held(wanted, same))
            yield pa.RecordBatch.from_arrays([pa.array(same[held]), pa.array([sets[k].tobytes() for k in held], pa.binary())], ["same", "shingles"])

    def compare(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole:
            held = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"]):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                held.append(both * 100 >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    sets = docs.select("text", F.xxhash64("doc_id").alias("id")).mapInArrow(find, "same long, shingles binary").dropDuplicates(["same"])
    for side in ("a", "b"):
        left = left.join(sets.select(F.col("same").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return left.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long")


def _open_pairs(apart: DataFrame, marked: bool = False) -> DataFrame:
    """Pairs (a, b) of sets of different components that share a prefix shingle and may be similar by size, place and marks."""
    x, y = apart.alias("x"), apart.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    reach = F.least(n - F.col("x.place"), m - F.col("y.place")) * (100 + PERCENT) >= (n + m) * PERCENT
    possible = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & _near(n, m) & reach
    if marked:
        differing = sum(F.bit_count(F.get("x.marks", F.lit(k)).bitwiseXOR(F.get("y.marks", F.lit(k)))) for k in range(MARKS))
        possible &= differing * (100 + PERCENT) <= (n + m) * (100 - PERCENT)
    return x.join(y, possible).select(F.col("x.same").alias("a"), F.col("y.same").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of near-duplicate documents among `docs` (doc_id, text).

    Words stand between ASCII white space, with A-Z lower-cased.  Two documents are linked when
    their sets of `WIDTH`-word shingles share `PERCENT` per cent of their union; a shorter text is one
    shingle.  Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach, one
    row for each input row.  Null and empty texts have no shingles and are linked with nothing.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    sets = stored(document_sets(docs))
    some = sets.where("n > 0")
    members = stored(some.groupBy("group", "same", "n").agg(F.min("doc_id").alias("owner"), F.first("outline").alias("outline"), F.first("marks").alias("marks")))
    leader = F.min_by(F.struct("same", "n", "outline", "owner"), "same")
    groups = stored(members.groupBy("group").agg(leader.alias("leader"), F.min("owner").alias("doc_id"), F.count("*").alias("n_members")))
    crowds = groups.where("n_members > 1")

    # One document of each group brings the prefix.
    prefixes = some.join(groups.select("group", "doc_id"), ["group", "doc_id"]).dropDuplicates(["group"])
    postings = prefixes.select("group", "n", "parts", F.posexplode("prefix").alias("place", "shingle"))
    parts = F.coalesce(F.get("parts", F.col("place")), F.lit(1))
    postings = postings.select("group", "n", "place", "shingle", F.pmod("group", parts).alias("part"), (parts > 1).alias("divided"))
    postings = postings.withColumn("n_groups", F.count("*").over(Window.partitionBy("shingle", "part")))
    shared = stored(postings.where("n_groups > 1 or divided").select("group", "n", "shingle", "place"))

    # Of the groups that share a shingle, the one with the fewest shingles of its own is nearest to all others.
    length = F.col("n") + 1 + F.floor(-PERCENT * F.col("n") / 100)
    rank = F.count("*").over(Window.partitionBy("group")) - length
    heads = shared.withColumn("rank", rank).groupBy("shingle").agg(F.max(F.struct("rank", "group"))["group"].alias("head"))
    meetings = shared.join(heads, "shingle").where("group != head").select("group", "head").distinct()
    sides = groups.select("group", *_sketch("a", "leader.")), groups.select(F.col("group").alias("head"), *_sketch("b", "leader."))
    between = meetings.join(sides[0], "group").join(sides[1], "head").drop("group", "head")
    within = members.select("group", *_sketch("a")).join(crowds.select("group", *_sketch("b", "leader.")), "group").where("a != b").drop("group")
    links = stored(similar_pairs(between.unionByName(within), docs))

    roots = components(links)
    placed = members.join(roots.withColumnRenamed("node", "same"), "same", "left").withColumn("root", F.coalesce("root", "same"))
    placed = stored(placed.select("group", "same", "n", "root"))
    crowded = placed.join(crowds.select("group"), "group").select(F.col("group").alias("shingle"), F.lit(0).alias("place"), "same", "n", "root")
    expanded = shared.select("group", "shingle", "place").join(placed, "group").select("shingle", "place", "same", "n", "root").union(crowded)
    mixed = expanded.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("shingle")
    apart = stored(expanded.join(mixed, "shingle"))
    crowded = apart.groupBy("shingle").agg(F.count("*").alias("n_sets")).where(F.col("n_sets") > CROWD).select("shingle")
    marked = apart.join(crowded, "shingle", "left_semi").join(members.select("same", "marks"), "same")
    open_pairs = _open_pairs(apart.join(crowded, "shingle", "left_anti")).union(_open_pairs(stored(marked), marked=True)).distinct()
    more = similar_pairs(open_pairs.join(members.select(*_sketch("a")), "a").join(members.select(*_sketch("b")), "b"), docs)

    roots = components(links.union(more)).withColumnRenamed("node", "same")
    rooted = members.join(roots, "same", "left").select("same", F.coalesce("root", "same").alias("root"), "owner")
    least = rooted.groupBy("root").agg(F.min("owner").alias("component_id"))
    named = rooted.join(least, "root").select("same", "component_id")
    return sets.select("doc_id", "n", "same").join(named, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that have the smallest doc_id of their component; rows without doc_id stay."""
    others = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("other_id")).distinct()
    return docs.join(others, docs["doc_id"] == others["other_id"], "left_anti")
