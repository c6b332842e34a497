"""Words, lines and their hashes for whole columns of text, as numpy arrays.

A column is cut into blocks of whole texts, so memory follows the block size
(or the longest single text), not the batch. Every text in a block is ended by
one newline, so no word or line reaches into the next text. Hashes are
polynomials over the bytes, read from one running sum: a word, a line or any
other span costs two lookups whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

EMPTY, NEWLINE = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())

_random = np.random.default_rng(20_240_229)
BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same values with A-Z read as a-z.
FOLDED_VALUE = BYTE_VALUE.copy()
FOLDED_VALUE[65:91] = BYTE_VALUE[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64; at least ``n`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finalizer of a 64-bit avalanche hash)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Block:
    """Some whole texts: ``data`` holds their bytes, ``edges`` where each begins; each ends with one added newline."""

    first: int
    data: np.ndarray
    edges: np.ndarray
    folded: bool = False

    @property
    def rows(self) -> int:
        return len(self.edges) - 1

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~SPACE[self.data]
        turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            turns = np.concatenate(([0], turns))
        return turns[0::2], turns[1::2]

    @property
    def starts(self) -> np.ndarray:
        return self._words[0]

    @property
    def ends(self) -> np.ndarray:
        return self._words[1]

    @cached_property
    def word_edges(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.starts, self.edges)

    @cached_property
    def _sums(self) -> np.ndarray:
        values = (FOLDED_VALUE if self.folded else BYTE_VALUE)[self.data]
        values *= powers(BASE, len(values))
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans ``[start, end)``."""
        h = self._sums[ends] - self._sums[starts]
        h *= powers(INVERSE, len(self.data) + 1)[starts]
        return mixed(h + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the lines of all texts start and end; a text without newline is one line."""
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate((np.zeros(min(1, len(ends)), ends.dtype), ends[:-1] + 1)), ends

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate((np.zeros(1, np.int64), np.cumsum(flags, dtype=np.int64)))
        return total[self.edges[1:]] - total[self.edges[:-1]]


def blocks(column: pa.Array, folded: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a string column; null counts as the empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths)
    first = 0
    while first < len(column):
        before = total[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(total, before + size, "right")))
        part = pc.binary_join_element_wise(column.slice(first, end - first), EMPTY, NEWLINE)
        part = part.combine_chunks() if isinstance(part, pa.ChunkedArray) else part
        edges = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[edges[0] : edges[-1]]
        yield Block(first, data, edges - edges[0], folded)
        first = end


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within one text, and where each text's begin.

    A text of fewer words gives one hash of its whole sequence; one without words gives none.
    """
    words, edges = block.word_hashes, block.word_edges
    counts = np.diff(edges)
    odd = np.uint64(0x9FB21C651E98DF25)
    n = max(0, len(words) - width + 1)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h = h * odd + words[i : i + n]
    h = mixed(h)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_edges = np.concatenate(([0], np.cumsum(sizes)))
    # positions of the runs kept: the first sizes[i] from each text's first word
    at = np.arange(out_edges[-1]) + np.repeat(edges[:-1] - out_edges[:-1], sizes)
    out = h[np.minimum(at, n - 1)] if n else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = np.uint64(counts[i])
        for w in words[edges[i] : edges[i + 1]]:
            short = mixed(np.array([short]) * odd + w)[0]
        out[out_edges[i]] = short
    return out, out_edges
