"""Personal data in texts: fixed patterns, and a semi-Markov random field for other spellings.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form are found by
pattern.  People also write them in other ways: without a plus sign, with dots for spaces or with a
mistyped digit.  For these a random field scores whole spans of tokens by what they look like from
end to end, and dynamic programming over spans of bounded length chooses boundaries and kinds
together.  The field is trained on the patterns' own finds, partly rewritten in other spellings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import stored

#: Kinds in the order in which spans that start at one place are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Numbers that no address follows are matched too, so that none is looked at twice.
ADDRESS = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TOKEN = re.compile(r"[^\W_]+|\s+|[\W_]")
#: What a span needs to be looked at: a number of its own, or a sign for "at".
ANCHOR = re.compile(r"(?<![^\W_])[0-9]++(?![^\W_])|@|[(\[]at[)\]]")
#: Characters looked at on either side of an anchor, and around a training span.
REACH, CONTEXT = 40, 12
LONGEST = 16
SLOTS = 1 << 12
MEMORY = 100_000

TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS = 300
EPOCHS = 4

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of the leftmost matches of each kind that do not overlap, in order."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            found.append((start, 0, done))
        at = text.find("@", done)
    for match in ADDRESS.finditer(text):
        if match[4] and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match.groups()):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() < 40 and 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _class(token: str) -> str:
    """What a token looks like: nines for digits, a for letters, x for both, one space, or the mark itself."""
    if token.isspace():
        return " "
    if not token.isalnum():
        return token
    return "9" * len(token) if token.isdecimal() else "x" if any(c.isdecimal() for c in token) else "a"


def _features(shape: str, before: str, after: str, checked: bool) -> list[int]:
    """Slots of the features of a whole span; `checked` says whether its digits pass the card check."""
    groups = [len(g) for g in re.findall("9+", shape)]
    marks = "".join(sorted(set(shape) - set("9ax")))
    said = (
        "any", f"shape {shape}", f"groups {groups}", f"digits {sum(groups)}", f"marks {marks}", f"ends {shape[0]}{shape[-1]}",
        f"before {before[:1]}", f"after {after[:1]}", f"check {checked} {sum(groups)}", f"small {len(groups) == 4 and max(groups) <= 3}",
    )
    return [zlib.crc32(f.encode()) % SLOTS for f in said]


def candidates(tokens: list[str]) -> Iterator[tuple[int, int, tuple]]:
    """Spans of tokens that could be personal data, and what describes each: shape, neighbours and card check."""
    classes = [_class(t) for t in tokens]
    signs = [k for k, t in enumerate(tokens) if t == "@" or t == "at" and 0 < k < len(tokens) - 1 and tokens[k - 1] in "(["]
    for start, first in enumerate(classes):
        if first[0] not in "9ax+(":
            continue
        stop = min(start + LONGEST, len(tokens))
        address = any(start < k < stop for k in signs)
        digits, has_sign = 0, False
        for end in range(start, stop):
            own = classes[end]
            has_sign |= end in signs
            digits += len(own) if own[0] == "9" else 0
            if "\n" in tokens[end] or (not address and (own[0] in "ax" or digits > 19)):
                break
            if own[0] in "9ax" and (has_sign and own[0] != "9" or not has_sign and first[0] not in "ax" and digits >= 7 and "a" not in classes[start:end]):
                number = "" if has_sign or not 12 <= digits <= 19 else _digits("".join(tokens[start : end + 1]))
                around = classes[start - 1][0] if start else "", classes[end + 1][0] if end + 1 < len(classes) else ""
                yield start, end + 1, ("".join(classes[start : end + 1]), *around, bool(number) and luhn(number))


def _log_sum(values: np.ndarray, axis: int | None = None) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + (top.squeeze(axis) if axis is not None else top.item())


@dataclass
class SpanField:
    """Weights of span features by kind, and of a kind following another; kind 0 is no personal data."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS, len(KINDS))))
    follows: np.ndarray = field(default_factory=lambda: np.zeros((len(KINDS) + 1, len(KINDS) + 1)))

    def __post_init__(self):
        self.known: dict[tuple, np.ndarray] = {}

    def scores(self, look: tuple) -> np.ndarray:
        """A score for each kind; spans that look alike are scored once."""
        if look not in self.known:
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[look] = self.weights[_features(*look)].sum(axis=0)
        return self.known[look]

    def best(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """The likeliest spans: first token, end token and kind (from 0)."""
        ending: dict[int, list] = {}
        for start, end, look in candidates(tokens):
            if self.scores(look).max() > 0:
                ending.setdefault(end, []).append((start, self.scores(look)))
        if not ending:
            return []
        score = np.full((len(tokens) + 1, len(KINDS) + 1), -np.inf)
        score[0, 0] = 0
        back = np.zeros((len(tokens) + 1, len(KINDS) + 1, 2), np.int64)
        for end in range(1, len(tokens) + 1):
            outside = score[end - 1] + self.follows[:, 0]
            score[end, 0], back[end, 0] = outside.max(), (end - 1, outside.argmax())
            for start, own in ending.get(end, ()):
                ways = score[start][:, None] + self.follows[:, 1:]
                total = ways.max(axis=0) + own
                better = np.flatnonzero(total > score[end, 1:])
                score[end, better + 1] = total[better]
                back[end, better + 1] = np.stack([np.full(len(better), start), ways.argmax(axis=0)[better]], axis=1)
        found, end, kind = [], len(tokens), int(score[-1].argmax())
        while end:
            start, before = back[end, kind].tolist()
            if kind:
                found.append((start, end, kind - 1))
            end, kind = start, before
        return found[::-1]


def fit(windows: list[tuple[list[str], tuple[int, int, int] | None]], epochs: int = EPOCHS, rate: float = 0.3, decay: float = 1e-3) -> SpanField:
    """Fit a field to windows of tokens with one span (first token, end token, kind) or none, by stochastic gradient steps."""
    model, kinds = SpanField(), len(KINDS) + 1
    squares, follow_squares = np.full(model.weights.shape, 1e-2), np.full(model.follows.shape, 1e-2)
    ready = []
    for tokens, truth in windows:
        spans = [(start, end, _features(*look)) for start, end, look in candidates(tokens)]
        if spans and (truth is None or any(truth[:2] == s[:2] for s in spans)):
            ready.append((len(tokens), sorted(spans, key=lambda s: s[1]), truth))
    rng = np.random.default_rng(11)
    for n, spans, truth in (ready[k] for _ in range(epochs) for k in rng.permutation(len(ready))):
        own = [model.weights[f].sum(axis=0) for _, _, f in spans]
        ahead, behind = np.full((n + 1, kinds), -1e9), np.full((n + 1, kinds), -1e9)
        ahead[0, 0], behind[n] = 0, 0
        by_end: dict[int, list[int]] = {}
        by_start: dict[int, list[int]] = {}
        for k, (start, end, _) in enumerate(spans):
            by_end.setdefault(end, []).append(k)
            by_start.setdefault(start, []).append(k)
        for at in range(1, n + 1):
            ahead[at, 0] = _log_sum(ahead[at - 1] + model.follows[:, 0])
            for k in by_end.get(at, ()):
                ahead[at, 1:] = np.logaddexp(ahead[at, 1:], _log_sum(ahead[spans[k][0]][:, None] + model.follows[:, 1:], axis=0) + own[k])
        for at in range(n - 1, -1, -1):
            behind[at] = model.follows[:, 0] + behind[at + 1, 0]
            for k in by_start.get(at, ()):
                behind[at] = np.logaddexp(behind[at], _log_sum(model.follows[:, 1:] + own[k] + behind[spans[k][1], 1:], axis=1))
        whole = _log_sum(ahead[n])
        follow_slope = np.zeros_like(model.follows)
        follow_slope[:, 0] -= np.exp(ahead[:-1] + model.follows[:, 0] + behind[1:, :1] - whole).sum(axis=0)
        follow_slope[0, 0] += n if truth is None else n - (truth[1] - truth[0]) - (truth[1] < n) - (truth[0] == n)
        if truth is not None:
            follow_slope[0, truth[2] + 1] += 1
            follow_slope[truth[2] + 1, 0] += truth[1] < n
        for k, (start, end, features) in enumerate(spans):
            chance = np.exp(ahead[start][:, None] + model.follows[:, 1:] + own[k] + behind[end, 1:] - whole)
            follow_slope[:, 1:] -= chance
            slope = -chance.sum(axis=0)
            if truth is not None and truth[:2] == (start, end):
                slope[truth[2]] += 1
            slope = slope - decay * model.weights[features]
            squares[features] += slope**2
            model.weights[features] += rate * slope / np.sqrt(squares[features])
        follow_squares += follow_slope**2
        model.follows += rate * (follow_slope - decay * model.follows) / np.sqrt(follow_squares)
    return model


def other_spellings(kind: int, span: str) -> list[str]:
    """Ways in which people also write a span that a pattern has found."""
    digits = _digits(span)
    if kind == 0:
        name, _, host = span.partition("@")
        return [f"{name} @ {host}", f"{name} (at) {host}", f"{name}[at]{host}"]
    if kind == 1:
        return [span.replace(".", "-"), span.replace(".", " . ")]
    if kind == 2:
        mistyped = digits[:-1] + str((int(digits[-1]) + 3) % 10)
        return [mistyped, ".".join(digits[k : k + 4] for k in range(0, len(digits), 4)), " ".join(mistyped[k : k + 4] for k in range(0, len(digits), 4))]
    local = digits[-10:]
    return [span[1:], f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"{local[:3]}.{local[3:6]}.{local[6:]}"]


def zones(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches of text around anchors, between the spans already taken."""
    walls = [(start, end) for start, _, end in taken] + [(len(text), len(text))]
    wall, low, zone = 0, 0, None
    for match in ANCHOR.finditer(text):
        while walls[wall][1] <= match.start() and wall < len(walls) - 1:
            low = max(low, walls[wall][1])
            wall += 1
        if walls[wall][0] < match.end():
            continue
        start, end = max(match.start() - REACH, low), min(match.end() + REACH, walls[wall][0])
        if zone and start <= zone[1] and low <= zone[0]:
            zone = zone[0], end
            continue
        if zone:
            yield zone
        zone = start, end
    if zone:
        yield zone


def zone_tokens(text: str, start: int, end: int) -> tuple[list[str], list[int]]:
    """The tokens of a zone and their places; words cut by its edges are left out."""
    found = [(m[0], m.start()) for m in TOKEN.finditer(text, start, end)]
    if start and found and text[start - 1].isalnum() and found[0][0].isalnum():
        del found[0]
    if end < len(text) and found and text[end].isalnum() and found[-1][0].isalnum():
        del found[-1]
    return [t for t, _ in found], [at for _, at in found]


def training_windows(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, windows: int = TRAINING_WINDOWS) -> DataFrame:
    """At most `windows` spans of each kind that patterns find in about `documents` texts, and as many zones without any.

    Returns kind (null for none), before, span and after.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (t for t in batch["text"].to_pylist() if t):
                taken = pattern_spans(text)
                rows += [(kind, text[max(start - CONTEXT, 0) : start], text[start:end], text[end : end + CONTEXT]) for start, kind, end in taken if end - start < 100]
                rows += [(None, "", text[start:end][: 4 * REACH], "") for start, end in zones(text, taken)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), *[pa.string()] * 3))], ["kind", "before", "span", "after"]
            )

    share = min(documents / max(docs.count(), 1), 1)
    drawn = docs.where(F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1_000_000)) < share * 1_000_000)
    found = stored(drawn.select("text").mapInArrow(find, "kind int, before string, span string, after string"))
    order = F.xxhash64("before", "span", "after"), F.col("span")
    return reduce(DataFrame.union, (found.where(F.col("kind").eqNullSafe(k)).orderBy(*order).limit(windows) for k in (None, *range(len(KINDS)))))


def train(docs: DataFrame) -> SpanField:
    """Fit the field on a bounded sample of `docs` (doc_id, text); without any match in it, the field finds nothing."""
    rows = training_windows(docs).collect()
    examples, shapes, others = [], set(), []
    for row in rows:
        if row["kind"] is None:
            others.append(TOKEN.findall(row["span"]))
            continue
        spellings = other_spellings(row["kind"], row["span"])
        for span in (row["span"], spellings[zlib.crc32(row["span"].encode()) % len(spellings)]):
            before, own, after = (TOKEN.findall(part) for part in (row["before"], span, row["after"]))
            if TOKEN.findall(row["before"] + span + row["after"]) == before + own + after:
                examples.append((before + own + after, (len(before), len(before) + len(own), row["kind"])))
                shapes.add("".join(map(_class, own)))
    # A span that looks like a known one is no example of text without personal data.
    clean = [(t, None) for t in others if not any(look[0] in shapes for _, _, look in candidates(t))]
    return fit(examples + clean)


def find_personal_data(docs: DataFrame, model: SpanField) -> DataFrame:
    """Personal data in each text of `docs` (doc_id, text).

    Returns, one row for each input row: doc_id and found, a list by start and then kind of spans
    with kind, start, end (in code points, exclusive) and by_pattern; those that the field adds never
    overlap those of the patterns.  A null or empty text has none.  Repeated rows are scanned each;
    other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                taken = pattern_spans(text) if text else []
                spans = [(*span, True) for span in taken]
                for start, end in zones(text, taken) if text else ():
                    tokens, places = zone_tokens(text, start, end)
                    spans += [(places[a], k, places[b - 1] + len(tokens[b - 1]), False) for a, b, k in model.best(tokens)]
                found.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "found"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, found array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")


def span_digests(found: DataFrame) -> DataFrame:
    """The number of pattern matches by kind, a digest of their list, and the list of all spans, as kind:start:end."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["by_pattern"])
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
