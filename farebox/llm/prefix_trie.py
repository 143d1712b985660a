"""A trie of conversations that begin alike, built as a burst trie.

Every conversation is a sequence of turn ids.  Containers hold the sequences that share a
beginning, and one that grows too large bursts: its beginning becomes a head of the trie, and the
next turn's id deals its sequences out to smaller containers.  What bursts follows from the size
that each beginning's container would have, so all of them burst in one step, however deep.  The
containers left are small enough to be sorted and swept into nodes by one task each; the heads above
them add up what their containers report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import stored

#: A container with more turns than this below its beginning bursts.
CONTAINER_TURNS = 1000
ROWS = 500
ID_BYTES = 16
ROOT = bytes(ID_BYTES)
WORD = r"[^\x20\x09-\x0D]+"

_NODE = "path binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_ABOVE = "above array<binary>, above_words array<long>"


@dataclass(frozen=True)
class Trie:
    """`nodes` has one row for each distinct beginning; `ends` says at which node (path) each conv_id ends."""

    nodes: DataFrame
    ends: DataFrame


def _next(path: bytes, turn: bytes) -> bytes:
    return hashlib.md5(path + turn).digest()


def _paths(ids: bytes) -> list[bytes]:
    """The names of all beginnings of a sequence, from the root to the whole."""
    found = [ROOT]
    for at in range(0, len(ids), ID_BYTES):
        found.append(_next(found[-1], ids[at : at + ID_BYTES]))
    return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield from batch.slice(at, ROWS).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most some thousand rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 8 * ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map(frame: DataFrame, make, kind: str) -> DataFrame:
    """Apply `make`, a function from an iterator of rows to one of tuples, to each partition."""
    arrow = {"binary": pa.binary(), "long": pa.int64(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, arrow[of]) for name, of in (column.split() for column in kind.split(", "))])
    return frame.mapInArrow(lambda batches: _batches(make(_rows(batches)), schema), kind)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conv_id the path of its whole sequence, the turn ids (joined) and each turn's number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = F.array_sort(F.collect_list("turn")).alias("turns")

    def joined(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            ids = b"".join(row["ids"])
            yield row["conv_id"], _paths(ids)[-1], ids, row["words"]

    lists = rows.groupBy("conv_id").agg(ordered).select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"))
    return _map(lists, joined, "conv_id long, path binary, ids binary, words array<long>")


def containers(sequences: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Add to distinct sequences (path, ids, words) the heads above each and `top`, the beginning that names its container.

    A sequence that ends at a head is in no container, and its top is null.
    """

    def beginnings(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            paths = _paths(row["ids"])
            for depth, beginning in enumerate(paths):
                yield row["path"], beginning, len(paths) - 1 - depth

    all_beginnings = stored(_map(sequences.select("path", "ids"), beginnings, "path binary, beginning binary, below long"))
    sizes = all_beginnings.groupBy("beginning").agg(F.sum("below").alias("turns"), F.count("*").alias("n"))
    heads = sizes.where((F.col("turns") > container_turns) & (F.col("n") > 1)).select("beginning")
    # All beginnings of a head are heads too, so their number says where a sequence leaves the heads.
    n_heads = all_beginnings.join(heads, "beginning", "left_semi").groupBy("path").agg(F.count("*").alias("n_heads"))

    def place(found: Iterator[dict]) -> Iterator[tuple]:
        for row in found:
            paths, n = _paths(row["ids"]), row["n_heads"] or 0
            yield *(row[c] for c in ("path", "ids", "words", "conv_id", "n")), paths[n] if n < len(paths) else None, paths[:n], [0, *row["words"]][:n]

    return _map(sequences.join(n_heads, "path", "left"), place, f"path binary, ids binary, words array<long>, conv_id long, n long, top binary, {_ABOVE}")


def sweep(rows: Iterator[dict]) -> Iterator[tuple]:
    """The nodes of one container, given its sequences in sorted order; its top comes first and brings what is above."""
    path, parent, depth, words, n, least = [], [], [], [], [], []

    def add(own: bytes, above: int, level: int, size: int) -> None:
        for column, value in ((path, own), (parent, above), (depth, level), (words, size), (n, 0), (least, None)):
            column.append(value)

    way: list[int] = []  # the nodes from the top to the end of the sequence before
    last, heads, heads_words = b"", [], []
    for row in rows:
        ids, sizes = row["ids"], row["words"]
        if not way:
            heads, heads_words = row["above"], row["above_words"]
            add(row["top"], -1, len(heads), sizes[len(heads) - 1] if heads else 0)
            way, last = [0], ids[: ID_BYTES * len(heads)]
        at = ID_BYTES * len(heads)
        while at < min(len(last), len(ids)) and last[at : at + ID_BYTES] == ids[at : at + ID_BYTES]:
            at += ID_BYTES
        del way[at // ID_BYTES - len(heads) + 1 :]
        for at in range(at, len(ids), ID_BYTES):
            above = way[-1]
            way.append(len(path))
            add(_next(path[above], ids[at : at + ID_BYTES]), above, depth[above] + 1, sizes[at // ID_BYTES])
        end, last = way[-1], ids
        n[end], least[end] = row["n"], row["conv_id"]

    children, leaves, saved = [0] * len(path), [0] * len(path), [0] * len(path)
    for k in range(len(path) - 1, -1, -1):  # every node comes after its parent
        leaves[k] = leaves[k] or 1
        saved[k] += (n[k] - 1) * words[k]
        if k:
            above = parent[k]
            n[above] += n[k]
            least[above] = min((i for i in (least[above], least[k]) if i is not None), default=None)
            children[above] += 1
            leaves[above] += leaves[k]
            saved[above] += saved[k]
    for k in range(len(path)):
        own = path[parent[k]] if k else heads[-1] if heads else None
        yield path[k], own, depth[k], least[k], least[parent[k]] if k else None, n[k], children[k], leaves[k], saved[k], None if k else heads, None if k else heads_words


def _head_nodes(reports: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes above the containers, from what containers and sequences that end at a head report."""
    each = reports.select("*", F.posexplode("above").alias("depth", "path"))
    depth = F.col("depth")
    heads = stored(
        each.withColumns({"words": F.get("above_words", depth), "above": F.slice("above", F.lit(1), depth)})
        .groupBy("path")
        .agg(
            F.first("above").alias("above"), F.first("depth").cast("long").alias("depth"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        )
        .withColumn("parent", F.try_element_at("above", F.lit(-1)))
    )
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("own")
    saved = heads.select(F.explode(F.concat("above", F.array("path"))).alias("path"), own).groupBy("path").agg(F.sum("own").alias("own"))
    children = heads.select("parent").union(tops.select("parent")).groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    return heads.join(saved, "path").join(children, "path").withColumn("saved_tokens", F.col("own") + F.col("below"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> Trie:
    """The prefix trie of the conversations in `turns` (conv_id, turn, role, text).

    A node stands for the conversations that begin with the same turns (role and text); the root has
    no turns.  `conversations` (conv_id) may name more, which have no turns at all.  Nodes have:
    path, a digest that identifies them, and their parent's; depth, the number of turns; conv_id, the
    smallest one, and the parent's; n_convs; n_children; n_leaves, the nodes without children among
    them and all nodes below; and saved_tokens, the words that need not be stored or computed again
    when each node's last turn is kept once for all its conversations, again over all nodes below.

    Turns are ordered by turn, a null one first; several rows of one turn, repeated ones too, are
    turns of their own in a fixed order.  A null role or text counts as empty.  Rows without conv_id
    form one conversation.  An empty table has no nodes; other columns are ignored.  The turn ids of
    one conversation are held together; the number of conversations that begin alike or are equal is
    not limited.
    """
    sequences = stored(turn_sequences(turns, conversations))
    firsts = F.first("ids").alias("ids"), F.first("words").alias("words")
    distinct = stored(sequences.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), *firsts))
    placed = stored(containers(distinct, container_turns))

    def nodes(rows: Iterator[dict]) -> Iterator[tuple]:
        for _, own in groupby(rows, lambda row: row["top"]):
            yield from sweep(own)

    held = placed.where("top is not null").drop("path")
    swept = stored(_map(held.repartition("top").sortWithinPartitions("top", "ids"), nodes, f"{_NODE}, {_ABOVE}"))
    tops = swept.where("above is not null")
    report = ["above", "above_words", "conv_id", "n_convs", "n_leaves", "saved_tokens"]
    ended = placed.where("top is null").select("above", "above_words", "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    heads = stored(_head_nodes(tops.select(report).union(ended.select(report)), tops))

    columns = [column.split()[0] for column in _NODE.split(", ")]
    loose = tops.drop("parent_conv_id").select(*(c for c in columns if c != "parent_conv_id")).unionByName(heads.select(*(c for c in columns if c != "parent_conv_id")))
    linked = loose.join(heads.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return Trie(swept.where("above is null").select(columns).unionByName(linked.select(columns)), sequences.select("path", "conv_id"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each path the SHA-256 of the conv_ids that end there, ascending and comma-joined.

    The ids are joined by value ranges first and the ranges hashed one after the other, so a path
    where very many conversations end needs no list of them all.
    """
    part = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").cast("binary").alias("part")
    parts = ends.groupBy("path", F.shiftright("conv_id", 16).alias("range")).agg(part)

    def digest(rows: Iterator[dict]) -> Iterator[tuple]:
        for path, own in groupby(rows, lambda row: row["path"]):
            total = hashlib.sha256(next(own)["part"])
            for row in own:
                total.update(b"," + row["part"])
            yield path, total.digest()

    found = _map(parts.where("range is not null").repartition("path").sortWithinPartitions("path", "range"), digest, "path binary, digest binary")
    return found.select("path", F.lower(F.hex("digest")).alias("ends_sha256"))
