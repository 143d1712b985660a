"""Benchmark decontamination that also catches questions with changed numbers, names and units.

Texts are turned into templates: numbers, names and units become typed placeholders.  Windows of
words and of templates are joined by hash.  Where a window of a document meets one of a benchmark
item word for word, it counts.  Where only the templates meet, the values behind their placeholders
are paired; such windows of a passage count only if one value of the item always meets the same
value of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.presence import maybe_held, presence
from farebox.llm.words import WordHasher, windows

WIDTH = 5
SHARE = 0.75
#: Templates of placeholders alone would meet in every table of numbers; windows with fewer plain words meet by their words only.
LEAST_PLAIN = 3
#: Common units of measure, money and time, as they stand in questions.
UNITS = "mm cm m km in ft mi mg g kg t lb oz ml l s min h hour hours minute minutes second seconds day days week weeks month months year years mph kmh usd eur gbp dollars euros pounds cents percent meters miles inches feet grams liters"

_LETTERS = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
_SEPARATORS = bytes(b for b in range(256) if b not in _LETTERS)
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


class Templates:
    """Templates of texts."""

    def __init__(self):
        self.hasher = WordHasher(_SEPARATORS, lower=True)
        (_, self.units, _, _), = self.hasher.texts(pa.array([UNITS]))

    def fill(self, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A text's words with placeholders put in, and for each word its value if it fills a placeholder, else 0."""
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        number = digits[ends] > digits[starts]
        # A capital says name only inside a sentence: after a small-letter word and one space.
        first, second = data[starts], data[np.minimum(starts + 1, ends - 1)]
        inside = np.concatenate([[False], (starts[1:] == ends[:-1] + 1) & (data[ends[:-1]] == 32)])
        name = (first >= 65) & (first <= 90) & (second >= 97) & inside
        unit = np.isin(words, self.units) & np.concatenate([[False], number[:-1]])
        template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
        return template, np.where(number | name | unit, words, np.uint64(0))


def text_windows(texts: DataFrame, key: str, widths: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of `texts` (key, text): key, place, window, values, part and plain.

    Every place has a window of its words and, if it has placeholders and at least `LEAST_PLAIN`
    plain words, one of its template.  `values` are a template's fillers by word or 0; a window of
    words has zeros only and place 0, as it counts wherever it stands.  `part` names what
    stands at the place: the template if `plain`, which says that it has enough plain words, else the
    words.  Windows have the given widths, by default `WIDTH` words or the whole of a shorter text.
    With `wanted`, a bitmap of hashes, windows surely not among them are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            found = []
            for row, (data, words, starts, ends) in enumerate(templates.hasher.texts(batch["text"])):
                if not len(words):
                    continue
                template, filler = templates.fill(data, words, starts, ends)
                filled = np.concatenate([[0], np.cumsum(filler != 0)])
                order, none = np.arange(len(words), dtype=np.uint64), np.zeros(len(words), np.uint64)
                for width in [min(WIDTH, len(words))] if widths is None else widths:
                    n_slots = filled[width:] - filled[:-width]
                    plain = width - n_slots >= LEAST_PLAIN
                    exact, typed = windows(words, width), windows(template, width)
                    for hashes, at, place, value in ((exact, np.arange(len(exact)), none, none), (typed, np.flatnonzero(plain & (n_slots > 0)), order, filler)):
                        if wanted is not None:
                            at = at[maybe_held(wanted, hashes[at])]
                        if len(at):
                            values = value[at[:, None] + np.arange(width)]
                            part = np.where(plain[at], typed[at], exact[at])
                            found.append((np.full(len(at), row), place[at], hashes[at], values.ravel(), part, plain[at], np.full(len(at), width)))
            if found:
                rows, places, hashes, values, parts, plains, sizes = (np.concatenate(x) for x in zip(*found))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(rows)), pa.array(places.view(np.int64)), pa.array(hashes.view(np.int64)), lists, pa.array(parts.view(np.int64)), pa.array(plains)],
                    [key, "place", "window", "values", "part", "plain"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(find, f"{key} {kind}, place long, window long, values array<long>, part long, plain boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    A document holds an item if at least `SHARE` of the item's windows stand in it, word for word or
    with values changed consistently: of all its windows, or of those with enough plain words to be
    found with changed values.  A window has `WIDTH` words; an item of fewer words is one window.  Returns
    doc_id, item_id and share, the greater of the two.  Texts without any letter or digit are in no
    pair; nor are rows without an id.  Repeated rows count once; other columns are ignored.
    """
    items = text_windows(benchmark.where("item_id is not null").dropDuplicates(["item_id", "text"]), "item_id")
    items = items.distinct().withColumnsRenamed({"place": "item_place", "values": "item_values"})
    counts = [F.countDistinct("part").alias("n"), F.countDistinct(F.when(F.col("plain"), F.col("part"))).alias("n_plain")]
    sizes = items.groupBy("item_id").agg(*counts).withColumnsRenamed({"n": "of", "n_plain": "of_plain"})
    widths = [r["width"] for r in items.select(F.size("item_values").alias("width")).distinct().collect()]
    found = text_windows(docs.where("doc_id is not null"), "doc_id", widths, presence(items, "window")).drop("part", "plain")
    fillers = F.filter(F.arrays_zip("item_values", "values"), lambda v: v["item_values"] != 0)
    # Windows with the same values as the item's have no shift, so they are apart from changed ones.
    shift = F.when(F.col("values") != F.col("item_values"), F.col("place") - F.col("item_place"))
    passages = (
        found.join(items, "window")
        .groupBy("doc_id", "item_id", shift.alias("shift"))
        .agg(F.collect_set(F.struct("part", "plain")).alias("parts"), F.array_distinct(F.flatten(F.collect_set(fillers))).alias("fillers"))
        .where(F.size("fillers") == F.size(F.array_distinct("fillers.item_values")))
    )
    held = passages.select("doc_id", "item_id", F.inline("parts")).groupBy("doc_id", "item_id").agg(*counts)
    share = F.greatest(F.col("n") / F.col("of"), F.try_divide("n_plain", "of_plain"))
    return held.join(sizes, "item_id").select("doc_id", "item_id", share.alias("share")).where(F.col("share") >= SHARE)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no benchmark item; see `find_leaks`."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaking_id"], "left_anti")
