"""Spelling variants: words that differ by one letter, found through Bloom filters.

All words at one letter's distance from a word can be listed, but few of them exist.  The corpus'
vocabulary is therefore held in Bloom filters, one for each word length, that every task carries.
A task generates the neighbours of its words, probes the filters and passes on the few that may
exist; a join with the vocabulary then removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text import lower_ascii, stored
from farebox.llm.words import mix

#: The letters of words, by code point: all of them take one byte in Latin-1.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a neighbour that is at least so many times as frequent.
TIMES = 10

#: Words held by one set of filters; a larger vocabulary takes several passes.
FILTER_WORDS = 1 << 23
BITS_A_WORD = 16
PROBES = 4
#: Longer words share one filter.
LONGEST = 64
#: Neighbours generated at a time.
STEP = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(20240311)).integers(1, 1 << 63, 256, dtype=np.uint64)


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The distinct words of `docs` (text) that are long and frequent enough, with their number n."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the list and letters, one row a word, for words of one length at a time."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        own, most = np.flatnonzero(lengths == length), max(STEP // int(length), 1)
        for part in (own[at : at + most] for at in range(0, len(own), most)):
            data = "".join(words[k] for k in part).encode("latin-1")
            yield part, np.frombuffer(data, np.uint8).reshape(len(part), length)


class WordFilters:
    """Bloom filters whose bits for one word all lie in one 64-bit block."""

    def __init__(self, words_by_length: dict[int, int]):
        self.first, self.size = {}, 0
        for length, n in sorted(words_by_length.items()):
            blocks = n * BITS_A_WORD // 64 + 1
            self.first[length] = self.size, blocks
            self.size += blocks
        self.blocks = np.zeros(self.size, np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that its word sets there."""
        first, blocks = self.first[min(length, LONGEST)]
        mixed = mix(hashes)
        block = np.uint64(first) + ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32))
        bits = (np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63)) for k in range(PROBES))
        return block.astype(np.int64), reduce(np.bitwise_or, bits)

    def maybe(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """False for words that are surely not held."""
        if min(length, LONGEST) not in self.first:
            return np.zeros(hashes.shape, bool)
        block, bits = self.places(hashes, length)
        return self.blocks[block] & bits == bits


def neighbours(letters: np.ndarray, filters: WordFilters) -> Iterator[tuple[int, bytes]]:
    """Row and spelling of possible neighbours of words of one length.

    Of two words that are near each other only one generates the other: the longer one, or else
    the one with the smaller letter where they differ.
    """
    length = letters.shape[1]
    powers = _powers(length)
    terms = _VALUES[letters] * powers
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    for letter in LETTERS:
        found = filters.maybe(whole - terms + _VALUES[letter] * powers, length) & (letters < letter)
        for row, at in np.argwhere(found):
            word = letters[row].tobytes()
            yield int(row), word[:at] + bytes([letter]) + word[at + 1 :]
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    found = filters.maybe(before - terms + (whole - before) * _BACK, length - 1)
    found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # of equal letters in a row, the first stands for all
    for row, at in np.argwhere(found):
        word = letters[row].tobytes()
        yield int(row), word[:at] + word[at + 1 :]


def _filled_filters(words: DataFrame) -> WordFilters:
    """Filters that hold `words` (word); their size is bounded by FILTER_WORDS."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()
    filters = WordFilters({r["length"]: r["count"] for r in lengths})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"].to_pylist()):
                hashes = (_VALUES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = filters.places(hashes, letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    held = words.select("word").mapInArrow(places, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[held["block"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return filters


def near_pairs(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """All pairs of `words` (word, n) that one inserted, deleted or replaced letter turns into each other.

    Returns word, n, near and near_n, each pair once.  `words` is read several times.
    """
    passes = words.count() // filter_words + 1

    def one_pass(number: int) -> DataFrame:
        held = words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == number)
        filters = _filled_filters(held)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
                for part, letters in _by_length(texts):
                    found = list(neighbours(letters, filters))
                    rows = part[[row for row, _ in found]] if found else part[:0]
                    near = pa.array([spelling.decode("latin-1") for _, spelling in found], pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array([texts[k] for k in rows], pa.string()), pa.array(counts[rows]), near], ["word", "n", "near"])

        possible = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        return possible.join(held.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")

    return reduce(DataFrame.union, map(one_pass, range(passes))).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form (word, root), the last word that forms lead to.

    Every step doubles the length of the chains followed.  Each form is several times as frequent
    as its word, so chains are short.
    """
    current = stored(forms)
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if current.join(further, "root", "left_semi").isEmpty():
            return current
        current = stored(current.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """Group the words of `docs` (text) with their more usual spellings.

    Words are runs of Latin letters, a to z and U+00C0 to U+00FF, with only A-Z lower-cased, of at
    least `least_letters` letters and `least_count` occurrences n.  A word's form is its most
    frequent neighbour, the first in code-point order of equal ones, if that is at least `times` as
    frequent.  Returns, one row a word: word; form, or null; root, the last word that forms lead to
    or the word itself; n; n_near, its number of neighbours; and form_n.  Null and empty texts have
    no words, repeated rows count each, other columns are ignored, and an empty table has no words.
    """
    words = stored(vocabulary(docs, least_letters, least_count))
    pairs = stored(near_pairs(words))
    sides = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    usual = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("usual")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), usual)
    usual_n = -F.col("usual.less")
    is_form = usual_n >= times * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("usual.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, usual_n).alias("form_n")
        )
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
