"""Token ids in binary files, compressed by a Re-Pair grammar.

Documents are encoded in ascending id order.  The ids of a block of documents form one sequence, in
which frequent pairs of neighbours are replaced by new ids again and again.  A block stores the
sequence that is left, the pair behind every new id and the number of tokens each one stands for,
so that a reader finds and expands any stretch of tokens without decoding what comes before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.chunk_ids import WORD_CUTS, ChunkIds

END_ID = 1
#: New ids fill what the vocabulary leaves of 16 bits, so sequences take two bytes an id.
ID_LIMIT = 1 << 16
BLOCK_TOKENS = 1 << 20
#: Free ids are shared out over so many rounds; later ones take what is left.
ROUNDS = 6
LEAST_PAIRS = 64
SLOT_BITS = 18
ROWS = 500

_LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Words end at white space and at these marks, which the tokenizers this module is for never join to a letter.
CUTS = (*WORD_CUTS, (_LETTERS, b",.;:!?"))


def compress(ids: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs of neighbours by ids from `first_new` on; returns the sequence and the pairs."""
    sequence, rules = ids.astype(np.int64), np.zeros((0, 2), np.int64)
    left = ROUNDS
    while len(sequence) >= 2 * LEAST_PAIRS and (free := ID_LIMIT - first_new - len(rules)) > 0:
        room, left = -(-free // left), max(left - 1, 1)
        pairs = sequence[:-1] << 16 | sequence[1:]
        slots = (pairs * 0x9E3779B97F4A7C1 & 0x7FFFFFFFFFFFFFFF) >> (63 - SLOT_BITS)
        counts = np.bincount(slots, minlength=1 << SLOT_BITS)
        frequent = np.flatnonzero(counts >= LEAST_PAIRS)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")][:room]
        if not len(frequent):
            break
        # One pair stands for each slot; others that share the slot stay for a later round.
        holder = np.full(1 << SLOT_BITS, -1)
        holder[slots] = pairs
        chosen = np.full(1 << SLOT_BITS, -1)
        chosen[frequent] = holder[frequent]
        at = np.flatnonzero(chosen[slots] == pairs)
        # Of overlapping places, every other one from the left is replaced.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - run) % 2 == 0]
        number = np.full(1 << SLOT_BITS, -1)
        number[frequent] = np.arange(len(frequent)) + first_new + len(rules)
        sequence[at] = number[slots[at]]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        new = chosen[frequent]
        rules = np.concatenate([rules, np.stack([new >> 16, new & 0xFFFF], axis=1)])
    return sequence, rules


def expansion_lengths(rules: np.ndarray, first_new: int) -> np.ndarray:
    """The number of tokens behind every id below `first_new` (one) and every new id."""
    lengths = np.ones(first_new + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[first_new + k] = lengths[a] + lengths[b]
    return lengths


def expand(sequence: np.ndarray, rules: np.ndarray, first_new: int) -> np.ndarray:
    """Put the pairs back until only tokens are left."""
    sequence = sequence.astype(np.int64)
    while len(new := np.flatnonzero(sequence >= first_new)):
        pair = rules[sequence[new] - first_new]
        sequence[new] = pair[:, 0]
        sequence = np.insert(sequence, new + 1, pair[:, 1])
    return sequence


def tokens_between(sequence: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_new: int, start: int, stop: int) -> np.ndarray:
    """Tokens start to stop of a block, expanding only the ids that cover them."""
    ends = np.cumsum(lengths[sequence])
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = ends[first - 1] if first else 0
    return expand(sequence[first:last], rules, first_new)[start - before : stop - before]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> tuple[ChunkIds, int]:
    """The encoder of a worker process, which serves the tasks that follow too, and the first id it leaves free."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    model = library.model

    def plain(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word.lower())]

    # A word of ASCII letters is lower-cased and goes whole to the merge rules, if the tokenizer works that way.
    direct = all(plain(w) == library.encode(w, add_special_tokens=False).ids for w in ("Words", "TOKENIZER", "x"))

    def encode(chunks: list[str]) -> list[list[int]]:
        words = [chunk.strip(" \n") for chunk in chunks]
        ids = [plain(w) if direct and w.isascii() and w.isalpha() else None for w in words]
        rest = iter(library.encode_batch_fast([w for w, own in zip(words, ids) if own is None], add_special_tokens=False))
        return [next(rest).ids if own is None else own for own in ids]

    if library.get_vocab_size() >= ID_LIMIT:
        raise ValueError(f"the tokenizer has {library.get_vocab_size()} ids; these files hold fewer than {ID_LIMIT}")
    return ChunkIds(encode, CUTS), library.get_vocab_size()


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every text of `docs` (doc_id, text) and write the ids as Parquet blocks to `path`.

    `tokenizer` is the JSON text of a tokenizer that drops white space; its special tokens are not
    added, and id 1 ends each document.  Documents are stored by ascending doc_id, then text; a null
    doc_id comes first.  A null or empty text has the end id only.  Repeated rows are stored each;
    other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, first_new = _encoder(tokenizer)
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, found, size = [], [], 0

        def packed() -> pa.RecordBatch:
            sequence, rules = compress(np.concatenate(found), first_new)
            lengths = expansion_lengths(rules, first_new)[first_new:]
            row = {
                "shard": shard, "block": block, "n_tokens": size, "first_new": first_new, "doc_ids": doc_ids, "doc_tokens": [len(f) for f in found],
                "sequence": sequence.astype("<u2").tobytes(), "rules": rules.astype("<u2").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema(
            [("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("first_new", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
            + [(name, pa.binary()) for name in ("sequence", "rules", "lengths")]
        )
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            together, bounds = chunks.ids(batch["text"])
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:]):
                ids = np.append(together[a:b], np.int32(END_ID))
                if found and size + len(ids) > BLOCK_TOKENS:
                    yield packed()
                    doc_ids, found, size, block = [], [], 0, block + 1
                doc_ids.append(doc_id)
                found.append(ids)
                size += len(ids)
        if found:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(
        encode,
        "shard int, block int, n_tokens long, first_new int, doc_ids array<long>, doc_tokens array<long>, sequence binary, rules binary, lengths binary",
    )
    blocks.write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored under `path`: doc_id, start, n_tokens and tokens.

    `start` counts the tokens of all documents before this one; `tokens` are the ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("own"))
    before = F.sum("own").over(Window.orderBy("shard")) - F.col("own")
    in_shard = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("shard", "block", "n_tokens").withColumn("in_shard", in_shard).join(shards.withColumn("before", before), "shard")
    starts = starts.select("shard", "block", (F.col("before") + F.col("in_shard")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
                sequence, rules = np.frombuffer(row["sequence"], "<u2"), np.frombuffer(row["rules"], "<u2").reshape(-1, 2)
                tokens = expand(sequence, rules, row["first_new"]).astype("<u4")
                counts = np.array(row["doc_tokens"])
                ends = np.cumsum(counts)
                bounds = (np.concatenate([[0], ends]) * 4).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts), binary],
                    ["doc_id", "start", "n_tokens", "tokens"],
                )

    return blocks.drop("n_tokens", "lengths").join(starts, ["shard", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, tokens binary")
