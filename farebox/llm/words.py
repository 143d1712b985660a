"""Words of a text column as 64-bit hashes, computed with NumPy over Arrow buffers.

A word's hash is a polynomial over its UTF-8 bytes, so whole batches are hashed with a few
vector operations and no Python string is made per word.  The hashes are the same in every
process, which lets tasks compare words, shingles and windows without sending their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def byte_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Running sums s and factors f; (s[b] - s[a]) * f[a] identifies the bytes from a to b."""
    up, down = _base_powers(max(len(data), PIECE_BYTES) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums, down


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; different seeds give independent results."""
    x = values ^ np.uint64(seed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Finds words between separator bytes and hashes them.

    `separators` are the ASCII bytes between words; with `lower`, A-Z count as a-z.
    """

    def __init__(self, separators: bytes = WHITESPACE, lower: bool = False):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        self.values = _BYTE_VALUES.copy()
        if lower:
            self.values[65:91] = self.values[97:123]

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, first bytes and end bytes of the words of one piece."""
        flags = np.zeros(len(data) + 2, np.int8)
        flags[1:-1] = self.in_word[data]
        steps = np.diff(flags)
        starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        sums, down = byte_sums(data, self.values)
        return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, first bytes and end bytes of all words; long texts go in pieces cut at separators."""
        found, at = [], 0
        while at < len(data):
            end = min(at + PIECE_BYTES, len(data))
            if end < len(data):
                cuts = np.flatnonzero(~self.in_word[data[at:end]])
                if len(cuts):
                    end = at + int(cuts[-1]) + 1
                else:
                    rest = np.flatnonzero(~self.in_word[data[end:]])
                    end = end + int(rest[0]) + 1 if len(rest) else len(data)
            hashes, starts, ends = self._words(data[at:end])
            found.append((hashes, starts + at, ends + at))
            at = end
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found))

    def texts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its bytes and its words' hashes, first bytes and end bytes; null counts as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
            if last == row + 1:
                own = data[offsets[row] : offsets[last]]
                yield own, *self.words(own)
            else:
                yield from self._joined(data, offsets[row : last + 1])
            row = last

    def _joined(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Hash several short texts at once, with a separator byte put between them."""
        sizes = np.diff(offsets)
        fresh = offsets[:-1] - offsets[0] + np.arange(len(sizes))
        gap = np.flatnonzero(~self.in_word)[0]
        together = np.insert(data[offsets[0] : offsets[-1]], offsets[1:-1] - offsets[0], gap)
        hashes, starts, ends = self._words(together)
        cuts = np.searchsorted(starts, [*fresh, len(together) + 1])
        for k, (first, size) in enumerate(zip(fresh, sizes)):
            own = slice(cuts[k], cuts[k + 1])
            yield together[first : first + size], hashes[own], starts[own] - first, ends[own] - first


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """One hash for each run of word hashes from a start to an end."""
    up, down = _base_powers(max(len(hashes), PIECE_BYTES) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum((mix(hashes, seed) if seed else hashes) * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts], seed)


def windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """One hash for each run of `width` consecutive word hashes."""
    starts = np.arange(max(len(hashes) - width + 1, 0))
    return span_hashes(hashes, starts, starts + width, seed)
