"""Token ids of texts, put together from the ids of chunks that a tokenizer encodes on their own."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from farebox.llm.words import PIECE_BYTES, byte_sums

_BREAKS = b" \n"
#: Texts are cut where a word ends.
WORD_CUTS = ((bytes(b for b in range(256) if b not in _BREAKS), _BREAKS),)


class ChunkIds:
    """Encodes texts chunk by chunk and remembers the ids of chunks seen before.

    `cuts` are pairs of byte sets; a text is cut between a byte of the first and one of the second.
    The tokenizer must never join what stands on either side of a cut.  `encode` gives the id lists
    of a list of chunks.  Words repeat so often that most are encoded once.  Chunks are known by
    their hashes, and all are forgotten when more than `size` are.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], cuts=WORD_CUTS, size: int = 2_000_000):
        self.encode, self.size = encode, size
        self.last, self.next = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
        for k, (last, following) in enumerate(cuts):
            self.last[list(last)] |= 1 << k
            self.next[list(following)] |= 1 << k
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        lists = self.encode(chunks)
        counts = np.array([len(ids) for ids in lists], np.int64)
        starts = len(self.flat) + np.cumsum(counts) - counts
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum()))])

    def _piece(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks between bounds, and the number of ids of each."""
        sums, down = byte_sums(data)
        hashes = (sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]]
        own, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(own) > self.size:
            self._forget()
        new = first[~np.isin(own, self.hashes, assume_unique=True)]
        if len(new):
            text = data.tobytes()
            chunks = [text[a:b].decode() for a, b in zip(bounds[new].tolist(), bounds[new + 1].tolist())]
            self._learn(hashes[new], chunks)
        at = np.searchsorted(self.hashes, own)[which]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.arange(total) + np.repeat(self.starts[at] - ends + counts, counts)], counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's own; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cuts = np.flatnonzero(self.last[data[:-1]] & self.next[data[1:]]) + 1
        bound = np.zeros(len(data) + 1, bool)
        bound[cuts] = bound[offsets] = True
        bounds = np.flatnonzero(bound)
        found, counts, at = [], [], 0
        while at < len(bounds) - 1:
            last = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES)) - 1)
            piece = data[bounds[at] : bounds[last]]
            ids, own = self._piece(piece, bounds[at : last + 1] - bounds[at])
            found.append(ids)
            counts.append(own)
            at = last
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        ids = np.concatenate(found) if found else np.zeros(0, np.int32)
        return ids, ends[np.searchsorted(bounds, offsets)]
