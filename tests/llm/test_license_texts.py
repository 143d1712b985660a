"""Whole licence texts with changes, and notices against a plain search; the documents are made up for the test."""

from __future__ import annotations

import random
import re
import time

from farebox.llm.license_scan import scan_licenses
from farebox.llm.license_texts import BSD, LICENCES, MIT

ADDED_CLAUSE = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software. THIS SOFTWARE IS"
PROSE = "the quick report of a copy in any software notice was without merit and provided for all persons who use it "


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r for _, r in sorted((r["doc_id"], r) for r in scan_licenses(docs).collect())]


def test_changed_licence_texts_are_found(spark):
    shuffled = MIT.split()
    random.Random(3).shuffle(shuffled)
    opening = MIT.replace("is hereby granted, free of charge, to any person", "is given, free of charge, to every person")
    cases = [
        *((licence.text, licence.label) for licence in LICENCES),
        (PROSE * 200 + opening.replace("AUTHORS OR COPYRIGHT HOLDERS", "OWNERS") + PROSE * 50, "mit"),
        (BSD.replace("THIS SOFTWARE IS", ADDED_CLAUSE), "bsd"),
        (f"{BSD} {PROSE * 30} {opening}", "bsd,mit"),
        (opening.replace("without restriction", "with restrictions"), ""),
        (" ".join(shuffled), ""),
        (PROSE * 300, ""),
    ]
    found = scanned(spark, [text for text, _ in cases])
    assert [r["labels"] for r in found] == [labels for _, labels in cases]
    assert all((r["score"] > 0.8) == bool(labels) for r, (_, labels) in zip(found, cases))
    assert all(0 <= r["score"] <= 1 for r in found)


def test_base_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["cc", "by", "CC", "general", "public", "License", "license", "all", "rights", "Reserved", "é", "x1", "K"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". ", " ", "_"]) for _ in range(rng.randrange(90))) for _ in range(300)] + ["", None]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for text, row in zip(texts, scanned(spark, texts)):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_a_long_list_of_licences_takes_linear_time(spark):
    scanned(spark, [MIT])
    began = time.monotonic()
    assert scanned(spark, [MIT * 800])[0]["labels"] == "mit"
    assert time.monotonic() - began < 60
