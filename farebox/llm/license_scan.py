"""Licence scans with a positional index of rare words.

Whole licence texts are found although some words were changed, added or left out.  The index holds
the places of each licence's rarest words, judged by how many documents hold them.  Wherever a
document has such a word, its place less that in the licence says where the licence would start.
If enough rare words agree on a start, the licence's key phrases are looked for from there on.

Short notices are found word for word, in the same way: all their rarest words must agree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.license_texts import LICENCES, Licence
from farebox.llm.text import lower_ascii

#: Bytes between words: everything in ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence phrase; `base` phrases count in n_base, first_word, last_word and base_labels."""

    label: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


#: Labels and key phrases of common licences and notices.
TEMPLATES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Template("apache", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification"),
    Template("mpl", "subject to the terms of the mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Template("cc-by", "creative commons attribution"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
)
#: A template's anchors are the rarer half of its words, but no more than this.
MAX_ANCHORS = 3

#: Rarest words of each licence text that the index holds.
INDEXED = 16
#: So many places must agree on a licence's start, up to this many words apart.
AGREEING = 5
SLACK = 12


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def document_frequency(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """The number of documents that hold each word of a fixed vocabulary."""
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = words.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def _constant(values: list) -> Column:
    return F.array(*(F.array(*map(F.lit, v)) if isinstance(v, (list, tuple)) else F.lit(v) for v in values))


def _with_licences(words: DataFrame, licences: tuple[Licence, ...], counts: dict[str, int]) -> DataFrame:
    """Add the licence texts in each row's `words`: label, and share of the licence's words that stand there."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, licence in enumerate(licences, 1):
        rarest = set(sorted(set(licence.words), key=lambda w: (counts[w], w))[:INDEXED])
        for offset, word in enumerate(licence.words):
            if word in rarest:
                postings.setdefault(word, []).append((number, offset))
    entries = (F.array(*(F.struct(F.lit(n).alias("licence"), F.lit(o).alias("offset")) for n, o in found)) for found in postings.values())
    index = F.create_map(*(part for word, entry in zip(postings, entries) for part in (F.lit(word), entry)))
    indexed = F.array(*map(F.lit, postings))

    places = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda p: F.array_contains(indexed, p["word"]))
    starts = F.flatten(
        F.transform(places, lambda p: F.transform(index[p["word"]], lambda e: F.struct(e["licence"].alias("licence"), (p["at"] - e["offset"]).alias("start"))))
    )
    enough = F.size(F.array_intersect("words", indexed)) >= AGREEING
    voted = words.withColumn("votes", F.when(enough, F.array_sort(starts)))

    def agreed(vote: Column, i: Column) -> Column:
        """In order, the last of enough places for one licence is near the first; equal starts count once."""
        last, previous = F.get("votes", i + (AGREEING - 1)), F.get("votes", i - 1)
        return ~previous.eqNullSafe(vote) & (last["licence"] == vote["licence"]) & (last["start"] - vote["start"] <= SLACK)

    lengths = _constant([len(licence.words) * 3 // 2 + 2 * SLACK for licence in licences])  # leaves room for added clauses
    keys, own_words = _constant([licence.keys for licence in licences]), _constant([sorted(set(licence.words)) for licence in licences])

    def passage(vote: Column) -> Column:
        return F.slice("words", F.greatest(vote["start"] - SLACK, F.lit(0)) + 1, F.element_at(lengths, vote["licence"]))

    def has_keys(found: Column) -> Column:
        text = F.concat(F.lit(" "), F.array_join(found["passage"], " "), F.lit(" "))
        return F.forall(F.element_at(keys, found["licence"]), lambda k: F.contains(text, F.concat(F.lit(" "), k, F.lit(" "))))

    def share(found: Column) -> Column:
        own = F.element_at(own_words, found["licence"])
        return F.size(F.array_intersect(own, found["passage"])) / F.size(own)

    candidates = voted.withColumn("candidates", F.filter("votes", agreed)).drop("votes")
    labels = F.array(*(F.lit(licence.label) for licence in licences))
    passages = F.transform("candidates", lambda v: F.struct(v["licence"].alias("licence"), passage(v).alias("passage")))
    checked = F.transform(F.filter(passages, has_keys), lambda f: F.struct(F.element_at(labels, f["licence"]).alias("label"), share(f).alias("share")))
    return candidates.withColumn("licences", F.when(F.size("candidates") > 0, checked)).drop("candidates")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, licences: tuple[Licence, ...] = LICENCES) -> DataFrame:
    """Licence texts and notices in each text of `docs` (doc_id, text).

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; a notice
    is found where its words stand next to each other, whatever stands between them.  Returns, one
    row for each input row: doc_id; n_words; n_base, the places of base phrases; first_word and
    last_word, the smallest and largest word index at which one starts, null without any;
    base_labels and labels, distinct, sorted and comma-joined; score, the larger of the share of a
    licence's words that stand there and the rarity of a notice's words against the rarest notice,
    0 without any.  A null or empty text has no words.  Repeated rows
    are scanned each; other columns are ignored.
    """
    words = docs.select("doc_id", _words(lower_ascii(F.coalesce("text", F.lit("")))).alias("words"))
    vocabulary = sorted({w for t in (*templates, *licences) for w in t.words})
    counts = document_frequency(words, vocabulary)
    rarity = {w: 1 / math.log(2 + n) for w, n in counts.items()}

    anchors = [sorted(set(t.words), key=lambda w: (counts[w], w))[: min(len(t.words) // 2, MAX_ANCHORS)] for t in templates]
    wanted = F.array(*map(F.lit, sorted({w for own in anchors for w in own})))
    places = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
        lambda p: F.array_contains(wanted, p["word"]),
    )
    places = F.when(F.arrays_overlap("words", wanted), places)
    indexed = _with_licences(words, licences, counts).select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"), places.alias("places"), F.coalesce("licences", F.array()).alias("licences")
    )

    def anchored(template: Template, anchor: str) -> Column:
        """Where the template would start, by the places of one of its anchors."""
        offset = template.words.index(anchor)
        return F.transform(F.filter("places", lambda p: p["word"] == anchor), lambda p: p["at"] - offset)

    def starts(template: Template, own: list[str]) -> Column:
        agreed = reduce(F.array_intersect, [anchored(template, a) for a in own])
        phrase = F.array(*map(F.lit, template.words))
        return F.filter(
            F.filter(agreed, lambda s: s >= 0),
            lambda s: F.slice("words", s + 1, len(template.words)) == phrase,
        )

    found = F.array(
        *(
            F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.base).alias("base"),
                F.lit(sum(rarity[w] for w in t.words)).alias("weight"),
                starts(t, own).alias("starts"),
            )
            for t, own in zip(templates, anchors)
        )
    )
    some = F.when(F.size("places") > 0, F.filter(found, lambda f: F.size(f["starts"]) > 0))
    matched = indexed.select("doc_id", "n_words", "licences", F.coalesce(some, F.filter(found, lambda f: F.lit(False))).alias("found"))

    base = F.filter("found", lambda f: f["base"])
    base_starts = F.flatten(F.transform(base, lambda f: f["starts"]))
    heaviest = max(sum(rarity[w] for w in t.words) for t in templates)

    def joined(*found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(f["label"] for f in found)))), ",")

    return matched.select(
        "doc_id",
        "n_words",
        F.size(base_starts).cast("long").alias("n_base"),
        F.array_min(base_starts).cast("long").alias("first_word"),
        F.array_max(base_starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found"), F.col("licences")).alias("labels"),
        F.coalesce(F.greatest(F.array_max(F.col("found.weight")) / heaviest, F.array_max(F.col("licences.share"))), F.lit(0.0)).alias("score"),
    )
