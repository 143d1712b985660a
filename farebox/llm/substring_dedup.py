"""Removal of long passages that stand more than once in a corpus, by De Bruijn compaction.

Each window of `WINDOW` words is known by its smallest k-mer, so equal windows pick equal k-mers,
and only a few k-mers of a text are picked.  These are the nodes of a graph whose edges are the
stretches of text from one node to the next.  Where a node always stands between the same two edges
the path does not branch, and everything along it repeats as a whole: its windows need no further
look.  Only windows at branching nodes are compared with each other, by their places in the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import WordHasher, mix, span_hashes, windows

WINDOW = 35
KMER = 8
ROWS = 500


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The best of each `width` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = best(values[:-span], values[span:]), span * 2
    return best(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


class Passage:
    """Windows, k-mers and picked nodes of one text of at least `window` words."""

    def __init__(self, words: np.ndarray, window: int):
        self.words, self.window, self.width = words, window, window - KMER + 1
        # The lowest bit is left free for a mark.
        self.kmers = windows(words, KMER) & ~np.uint64(1)
        least = _sliding(self.kmers, self.width, np.minimum)
        around = np.zeros(self.width - 1, np.uint64)
        self.picked = _sliding(np.concatenate([around, least, around]), self.width, np.maximum) == self.kmers
        self.nodes = np.flatnonzero(self.picked)

    def edges(self) -> np.ndarray:
        """For each node one hash of the text from the node before it to the node after it, or to the text's ends."""
        starts = np.concatenate([[0], self.nodes[:-1]])
        ends = np.concatenate([self.nodes[1:] + KMER, [len(self.words)]])
        edges = span_hashes(self.words, starts, ends) + self.nodes.astype(np.uint64) - starts.astype(np.uint64)
        edges[0] = mix(edges[:1], 1)[0]
        edges[-1] = mix(edges[-1:], 2)[0]
        return edges

    def repeated(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that surely repeat, and windows to compare, by `marks`: place * 2, plus 1 at branching nodes."""
        known, plain = np.zeros(len(self.kmers), np.uint64), np.zeros(len(self.kmers), bool)
        known[marks >> 1] = 1
        plain[marks[marks & 1 == 0] >> 1] = True
        alive = (_sliding(self.kmers | known, self.width, np.minimum) & np.uint64(1)).astype(bool)
        branching = np.concatenate([[0], np.cumsum(self.picked & ~plain)])
        smooth = branching[self.width :] == branching[: -self.width]
        return alive & smooth, np.flatnonzero(alive & ~smooth)


def _batches(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def _marks(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    """Each row's list as an array; null counts as empty."""
    lists = batch[column]
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _graph_nodes(texts: DataFrame, window: int) -> DataFrame:
    """Picked nodes of all texts: key, place, node and edges."""

    def find(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _batches(whole):
            found = []
            for key, (_, words, _, _) in zip(batch["key"].to_pylist(), hasher.texts(batch["text"])):
                if len(words) >= window:
                    own = Passage(words, window)
                    found.append((np.full(len(own.nodes), key), own.nodes, own.kmers[own.nodes].view(np.int64), own.edges().view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "place", "node", "edges"])

    return texts.mapInArrow(find, "key long, place long, node long, edges long")


def _open_windows(marked: DataFrame, window: int) -> DataFrame:
    """Windows at branching nodes: key, place and two independent hashes."""

    def find(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _batches(whole):
            found = []
            for key, marks, (_, words, _, _) in zip(batch["key"].to_pylist(), _marks(batch, "marks"), hasher.texts(batch["text"])):
                at = Passage(words, window).repeated(marks)[1]
                if len(at):
                    found.append((np.full(len(at), key), at, *(windows(words, window, seed)[at].view(np.int64) for seed in (0, 1))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "place", "window", "check"])

    # doc_id comes along so that all joins with the texts read one and the same shuffle.
    return marked.select("key", "doc_id", "marks", "text").mapInArrow(find, "key long, place long, window long, check long")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text of `docs` (doc_id, text) the words of passages that stand anywhere else too.

    A word goes if one of the runs of `window` words that cover it also starts at another place, in
    the same text or another one; what is removed does not change what repeats.  Words stand between
    ASCII white space and are compared as they are.  Returns doc_id, n_words, n_removed and kept,
    the words that stay, joined by one space, one row for each input row.  A null or empty text has
    no words.  Rows that repeat an id and text are copies of each other.  Other columns are ignored.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    nodes = _graph_nodes(texts.select("key", "text"), window)
    repeated = nodes.groupBy("node").agg(F.count("*").alias("n"), (F.min("edges") != F.max("edges")).cast("long").alias("branching")).where("n > 1")
    mark = (F.col("place") * 2 + F.col("branching")).alias("mark")
    marks = nodes.select("key", "place", "node").join(repeated, "node").select("key", mark).groupBy("key").agg(F.collect_set("mark").alias("marks"))

    opened = _open_windows(texts.join(marks, "key"), window)
    again = opened.groupBy("window", "check").agg(F.count("*").alias("n")).where("n > 1").select("window", "check")
    places = opened.join(again, ["window", "check"]).groupBy("key").agg(F.collect_set("place").alias("places"))

    def cut(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _batches(whole):
            n_words, n_removed, kept = [], [], []
            for marks, places, text in zip(_marks(batch, "marks"), _marks(batch, "places"), batch["text"]):
                words = text.as_py().encode().split()
                keep = np.ones(len(words), bool)
                if len(marks):
                    ((_, hashes, _, _),) = hasher.texts(pa.array([text.as_py()]))
                    starts = Passage(hashes, window).repeated(marks)[0]
                    starts[places] = True
                    change = np.zeros(len(words) + 1, np.int64)
                    change[: len(starts)] += starts
                    change[window : window + len(starts)] -= starts
                    keep = np.cumsum(change)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep.tolist())).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.join(marks.join(places, "key", "left"), "key", "left").select("doc_id", "text", "marks", "places")
    return found.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
