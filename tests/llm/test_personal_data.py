"""Personal data: patterns against a plain search, and the trained field on other spellings.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from farebox.llm import personal_data as personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")), "card": 12 <= len(digits) <= 19 and personal.luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((match.start(), order, match.end()))
    return sorted(found)


def odd_texts() -> list[str]:
    rng = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "(", ")", "1", "25", "256", "0000000255", "4111111111111111", "a", "é", "_b", "x.y", "%", "\n", "+1", "٣", "4111 1111-1111 1111"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(6000)]


def test_patterns_equal_a_plain_search():
    for text in [*odd_texts(), "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "a@@b.c", "a@b@c.d"]:
        assert personal.pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 3_000_000 + "@", "1" * 3_000_000, "1." * 1_000_000, "+1" + " " * 3_000_000, "@" * 1_000_000, "12 " * 100_000], ids=lambda t: t[:4])
def test_very_long_texts_take_linear_time(text):
    model = personal.SpanField()
    taken = personal.pattern_spans(text)
    for start, end in personal.zones(text, taken):
        model.best(personal.zone_tokens(text, start, end)[0])


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    rng = random.Random(9)
    words = "the a of report was sent to our office by them in may version part".split()

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def card() -> str:
        return next(c for c in (digits(16) for _ in range(1000)) if personal.luhn(c))

    found = []
    for _ in range(400):
        own = rng.choice([f"{rng.choice(words)}.{digits(2)}@mail{digits(1)}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), card(), f"+1 ({digits(3)}) 555-{digits(4)}", f"version {digits(1)}.{digits(1)}", f"{digits(4)} pages"])
        found.append(" ".join([*rng.choices(words, k=12), own, *rng.choices(words, k=12)]))
    return found


def test_field_finds_other_spellings_and_leaves_clean_texts(spark, corpus):
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    model = personal.train(docs)
    cases = {
        "please call (415) 555-0134 before noon": ["phone"], "or write to jane.77 (at) mail4.example.com today": ["email"], "the card 4111111111111112 was refused": ["card"],
        "in version 4.0 of part 3, page 1200": [], "we met in 2019 and 2020": [], "call +1 (415) 555-0134 now": ["phone"],
    }
    rows = [(i, text, "x") for i, text in enumerate([*cases, None, "", *cases])]
    got = {}
    for row in personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, found string"), model).collect():
        text = rows[row["doc_id"]][1]
        assert got.setdefault(text, [s["kind"] for s in row["found"]]) == [s["kind"] for s in row["found"]]
        assert all(text[s["start"] : s["end"]].strip() == text[s["start"] : s["end"]] for s in row["found"])
    assert got == cases | {None: [], "": []}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal.span_digests(personal.find_personal_data(docs, personal.train(docs))).collect() == []
