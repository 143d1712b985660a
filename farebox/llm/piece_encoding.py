"""SentencePiece encoding that keeps each piece's place in the source text.

The text is first rewritten by the model's compiled character map: at each place the longest
prefix that the map holds is replaced, and every byte written remembers the source byte it came
from.  Pieces cover the rewritten text without gaps, so their lengths give their places there, and
the remembered bytes project those places to the original text.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.chunk_ids import WORD_CUTS, ChunkIds

SPACE = "▁"
ROWS = 500


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        self.units, self.written = np.zeros(0, np.uint32), b""
        if compiled:
            (size,) = struct.unpack_from("<I", compiled)
            self.units = np.frombuffer(compiled, np.uint32, size // 4, 4)
            self.written = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of source[at:]."""

        def child(node: int, unit: int) -> int:
            return node ^ ((unit >> 10) << ((unit & 512) >> 6))

        found, node = None, child(0, int(self.units[0]))
        for end in range(at, len(source)):
            node ^= source[end]
            unit = int(self.units[node])
            if unit & 0x800000FF != source[end]:
                break
            node = child(node, unit)
            if unit & 256:
                found = end + 1 - at, int(self.units[node]) & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.written[found[1] : self.written.index(b"\0", found[1])]

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """The rewritten text, and for each of its bytes and its end the source byte; None if nothing can change."""
        if not len(self.units):
            return text, None
        source, out, places, at = text.encode(), bytearray(), [], 0
        while at < len(source):
            size, new = self.longest(source, at) or (0, b"")
            if not size:
                size = 1
                while at + size < len(source) and source[at + size] & 0xC0 == 0x80:
                    size += 1
                new = source[at : at + size]
            places += [at] * len(new)
            out += new
            at += size
        return out.decode(), np.array([*places, at], np.int64)


def as_spaces(text: str, source: np.ndarray | None) -> tuple[str, np.ndarray | None]:
    """Turn the sign that stands for a space in pieces into one, and keep the source byte of each byte that is left."""
    if SPACE not in text:
        return text, source
    data = np.frombuffer(text.encode(), np.uint8)
    sign = np.frombuffer(SPACE.encode(), np.uint8)
    found = np.flatnonzero((data[:-2] == sign[0]) & (data[1:-1] == sign[1]) & (data[2:] == sign[2]))
    source = np.arange(len(data) + 1) if source is None else source
    return text.replace(SPACE, " "), np.delete(source, np.concatenate([found + 1, found + 2]))


class PieceEncoder:
    """Encodes with a SentencePiece model, given as the bytes of its file.

    The model must keep repeated spaces and fall back to bytes, so that every character of the
    rewritten text belongs to a piece of known length.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must keep spaces, put them before words and fall back to bytes")
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.character_map = CharacterMap(rules.precompiled_charsmap)
        self.lead = " " if rules.add_dummy_prefix else ""
        pieces = [p.piece.replace(SPACE, " ") for p in proto.pieces]
        self.lengths = np.array([1 if p.type == p.BYTE else len(text.encode()) for p, text in zip(proto.pieces, pieces)])
        # Pieces with a space after a letter, or with a line break, would join what the cuts set apart.
        joined = any(" " in text.lstrip(" ") or "\n" in text for text in pieces)
        rules.precompiled_charsmap, rules.add_dummy_prefix = b"", False
        plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.chunks = ChunkIds(lambda chunks: plain.encode(chunks, num_threads=1), cuts=() if joined else WORD_CUTS)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces and the source byte at which each starts; it ends where the next one starts."""
        normal = [as_spaces(*self.character_map.normalize(text)) for text in texts]
        ids, bounds = self.chunks.ids(pa.array([self.lead + text if text else "" for text, _ in normal], pa.large_string()))
        ends = np.cumsum(self.lengths[ids])
        starts = ends - self.lengths[ids]
        found = []
        for (_, source), a, b in zip(normal, bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.maximum(starts[a:b] - starts[a] - len(self.lead), 0) if b > a else starts[:0]
            found.append((ids[a:b], own if source is None else source[own]))
        return found


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of a worker process; what it has learnt serves the tasks that follow."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text of `docs` (doc_id, text) with a SentencePiece model.

    Returns, one row for each input row: doc_id; ids, as the library gives them without begin and
    end ids; starts, the first source byte of each piece, which ends where the next one starts; and
    decoded, the library's decoding of the ids.  A null or empty text has no pieces and decodes to
    an empty one.  Repeated rows are encoded each; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for whole in batches:
            for batch in (whole.slice(at, ROWS) for at in range(0, len(whole), ROWS)):
                found = encoder.encode(batch["text"].fill_null("").to_pylist())
                ends = np.cumsum([0, *(len(ids) for ids, _ in found)], dtype=np.int32)
                ids, starts = (np.concatenate([f[k] for f in found]).astype(np.int32) for k in (0, 1))
                decoded = [encoder.decoder.decode(ids.tolist()) for ids, _ in found]
                lists = [pa.ListArray.from_arrays(ends, values) for values in (ids, starts)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "starts", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, starts array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """The number of ids and SHA-256 digests of the comma-joined ids and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
