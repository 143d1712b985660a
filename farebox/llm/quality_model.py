"""A quality classifier: a factorisation machine over words, structure and length.

Each text becomes shares of hashed words and a few figures on its structure.  The machine adds a
weight for each feature and, for each pair of features, the product of two short vectors.  The sum
over all pairs equals half the difference between a squared sum and a sum of squares, so a text is
scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import WordHasher

WORD_FEATURES = 1 << 11
FACTORS = 8
ROWS = 256
TRAINING_ROWS = 8000
EPOCHS = 30
#: Bytes by kind: space, line break, digit, capital, small letter, mark, beyond ASCII.
_KINDS = np.array([1 if b in (10, 13) else 0 if b <= 32 else 2 if 48 <= b <= 57 else 3 if 65 <= b <= 90 else 4 if 97 <= b <= 122 else 6 if b >= 128 else 5 for b in range(256)])


class Features:
    """Word shares and structure figures of texts."""

    size = WORD_FEATURES + 12

    def __init__(self):
        self.hasher = WordHasher(lower=True)

    def of(self, texts: pa.Array) -> np.ndarray:
        """One row of features for each text; null counts as empty."""
        found = np.zeros((len(texts), self.size), np.float32)
        for row, (data, words, starts, ends) in zip(found, self.hasher.texts(texts)):
            if not len(words):
                continue
            counts = np.bincount((words >> np.uint64(53)).astype(np.int64), minlength=WORD_FEATURES)
            row[:WORD_FEATURES] = np.sqrt(counts / len(words))
            kinds = np.bincount(_KINDS[data], minlength=7) / len(data)
            lines = data.tobytes().split(b"\n")
            sizes = ends - starts
            row[WORD_FEATURES:] = [
                *np.sqrt(kinds), np.log1p(len(words)) / 10, sizes.mean() / 10, sizes.max() / 100,
                np.count_nonzero(counts) / min(len(words), WORD_FEATURES), len(set(lines)) / len(lines),
            ]
        return found


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights of single features and the factors whose products weigh their pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        pairs = ((features @ self.factors) ** 2 - features**2 @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + features @ self.weights + pairs, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, rows_in_order: np.ndarray | None = None, epochs: int = EPOCHS, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit a machine by Adam on small batches, drawn from the rows in the given order; both labels weigh the same.

    Without both labels there is nothing to tell apart, and every score is the share of label 1, or
    one half without any label.
    """
    rng = np.random.default_rng(7)
    n, size = features.shape
    ones = labels.mean() if n else 0.5
    w, v = np.zeros(size, np.float32), rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    if ones in (0, 1) or not n:
        share = min(max(float(ones), 0.01), 0.99)
        return FactorisationMachine(float(np.log(share / (1 - share))), w, v * 0)
    weight = np.where(labels == 1, 0.5 / ones, 0.5 / (1 - ones)).astype(np.float32)
    state = [np.zeros(1, np.float32), w, v]
    first, second, step = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state], 0
    rows_in_order = np.arange(n) if rows_in_order is None else rows_in_order
    for _ in range(epochs):
        order = rows_in_order[rng.permutation(n)]
        for rows in (order[at : at + ROWS] for at in range(0, n, ROWS)):
            x, step = features[rows].astype(np.float32), step + 1
            machine = FactorisationMachine(float(state[0][0]), state[1], state[2])
            error = ((machine.score(x) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            sums = x @ state[2]
            slopes = [
                error.sum(keepdims=True),
                error @ x + decay * state[1],
                x.T @ (error[:, None] * sums) - (error @ x**2)[:, None] * state[2] + decay * state[2],
            ]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                state[k] = state[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(state[0][0]), state[1].astype(np.float32), state[2].astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """True for documents whose labels are kept for testing: a third, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on labelled documents that are not held out, at most `rows` of them, drawn by a hash of their ids.

    Rows without doc_id or quality are passed over, as are ids with no text row.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The draw has a fixed greatest size, so it goes to the documents and not they to it.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            found = features.of(batch["text"]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), pa.array([row.tobytes() for row in found], pa.binary())], ["quality", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, labels = [np.zeros((0, Features.size), np.float16)], [np.zeros(0, np.float32)]
        for batch in batches:
            found.append(np.stack([np.frombuffer(row.as_buffer(), np.float16) for row in batch["features"]]))
            labels.append(batch["quality"].to_numpy().astype(np.float32))
        # The features stay in half precision; only one small batch at a time is widened.
        features = np.concatenate(found)
        order = np.lexsort((features[:, 0], features[:, WORD_FEATURES:].sum(axis=1)))  # tasks end in any order
        machine = fit(features, np.concatenate(labels), order)
        parts = [machine.weights.astype(np.float32).tobytes(), machine.factors.astype(np.float32).tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([machine.bias]), *(pa.array([part], pa.binary()) for part in parts)], ["bias", "weights", "factors"])

    # One task fits the machine on the bounded sample, so that the driver holds its weights only.
    sample = texts.mapInArrow(describe, "quality int, features binary").limit(rows)
    fitted = sample.mapInArrow(learn, "bias double, weights binary, factors binary").collect()
    if not fitted:
        return fit(np.zeros((0, Features.size), np.float16), np.zeros(0, np.float32))
    bias, weights, factors = fitted[0]
    return FactorisationMachine(bias, np.frombuffer(weights, np.float32), np.frombuffer(factors, np.float32).reshape(-1, FACTORS))


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Score every text of `docs` (doc_id, text) from 0 to 1; higher means that label 1 is likelier.

    Returns doc_id, held_out, score and predicted, 1 from a score of 0.5 on, one row for each input
    row.  A null or empty text has no features and gets the score of the machine's bias.  Repeated
    rows are scored each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(machine.score(features.of(batch["text"])).astype(np.float64))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, machine: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores at least `least`; rows without doc_id stay."""
    low = score_quality(docs, machine).where(F.col("score") < least).select(F.col("doc_id").alias("low_id")).distinct()
    return docs.join(low, docs["doc_id"] == low["low_id"], "left_anti")
