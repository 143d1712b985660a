"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from farebox.llm import spelling_variants as variants

#: Made up for the test: misspelt and foreign words, repeated rows, one very long word, no text at all.
TEXTS = [
    "Weather weather weather whether weathr wheather " * 6, "weathr weathr weatherr weatherr weather's", "Größeren größeren grösseren größerem größerem",
    None, "", "short words only", "aaaaaaaa aaaaaaaa aaaaaaa aaaaaaa", "aaaaaaaa aaaaaaa", "ÀÉÎÕÜßÿx ÀÉÎÕÜßÿx ÀÉÎÕÜßÿ àÉÎÕÜßÿx àÉÎÕÜßÿx ÀÉÎÕÜßÿ",
    "z" * 3000 + " " + "z" * 3000 + " " + "z" * 2999 + "y " + "z" * 2999 + "y", "colour colours colours colors colors " * 2, "weathr7weathr_weathr",
]


def expected(texts: list[str | None]) -> dict[str, tuple]:
    upper = {c: c + 32 for c in range(65, 91)}
    found = Counter(w.translate(upper) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    words = {w: n for w, n in found.items() if n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    neighbours = {w: [v for v in words if near(w, v)] for w in words}
    usual = {w: min(own, key=lambda v: (-words[v], v)) for w, own in neighbours.items() if own}
    form = {w: v for w, v in usual.items() if words[v] >= 10 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (w, form.get(w), root(w), n, len(neighbours[w]), words.get(form.get(w))) for w, n in words.items()}


def test_equals_comparing_all_pairs(spark):
    texts = TEXTS + ["weatherly " * 2, "weather " * 60, "wheather"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {row["word"]: tuple(row) for row in variants.spelling_variants(docs).collect()}
    assert got == expected(texts)
    assert got["weatherr"][1] == "weather"


@pytest.mark.parametrize("filter_words", [3, 1000])
def test_several_passes_find_the_same_pairs(spark, filter_words):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    words = variants.stored(variants.vocabulary(docs))
    pairs = [tuple(sorted((row["word"], row["near"]))) for row in variants.near_pairs(words, filter_words).collect()]
    assert len(pairs) == len(set(pairs))
    assert Counter(w for pair in pairs for w in pair) == Counter({w: row[4] for w, row in expected(TEXTS).items() if row[4]})


def test_forms_lead_to_the_last_root(spark):
    text = " ".join(["abcdefgh"] * 2 + ["abcdefgg"] * 20 + ["abcdeffg"] * 200 + ["abcdefff"] * 2000)
    got = {row["word"]: row["root"] for row in variants.spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert set(got.values()) == {"abcdefff"}


def test_empty_table(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
