"""Words of many texts at once, found with numpy over the UTF-8 bytes of an Arrow column.

ASCII separators never occur inside a multi-byte UTF-8 character, so a table over the 256
byte values decides exactly which bytes belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def fold_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _FOLD[data]


# Separators become this byte, which occurs in no UTF-8 text.
_SEPARATOR = 0xFF


def word_table(separators: bytes) -> np.ndarray:
    """Byte table that lower-cases A-Z and marks separator bytes."""
    table = _FOLD.copy()
    table[np.frombuffer(separators, dtype=np.uint8)] = _SEPARATOR
    return table


# Words end at ASCII white space.
SPACE_SEPARATED = word_table(bytes([32, *range(9, 14)]))
# Words are runs of ASCII letters, ASCII digits and all non-ASCII characters.
ALPHANUMERIC = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_RADIX), -1, 1 << 64))
    up, down = np.full(size, _RADIX), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Block:
    """Consecutive texts as one byte array. Null texts are empty."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole texts of about ``block_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Word spans of a block: ``first[d]`` to ``first[d + 1]`` are the words of text d."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash for each word, or for its first ``length`` bytes; equal bytes have equal
        hashes in every block."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = max(BLOCK_BYTES, 1 << (len(self.folded) - 1).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(self.folded) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.folded] * up[:len(self.folded)], out=sums[1:])
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((sums[ends] - sums[self.starts]) * down[self.starts])

    def texts(self) -> pa.Array:
        """The folded words themselves, as an Arrow binary array."""
        lengths = self.ends - self.starts
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        kept = self.folded[self.folded != _SEPARATOR]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(kept))])


def find_words(block: Block, table: np.ndarray) -> Words:
    """Spans of the maximal runs of non-separator bytes, never across two texts."""
    folded = table[block.data]
    inside = folded != _SEPARATOR
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(folded))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(folded, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct word n-grams as sorted 64-bit hashes.

    A text with fewer than ``size`` words, but not none, has its whole sequence as one
    n-gram; a text without words has the empty set.
    """
    h = words.hashes()
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    if len(h) >= size:
        grams = np.zeros(len(h) - size + 1, np.uint64)
        for j in range(size):
            grams += h[j:len(h) - size + 1 + j] * factors[j]
        grams = mix(grams)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            yield np.unique(grams[a:b - size + 1])
        elif b > a:
            yield mix(np.array([np.sum(h[a:b] * factors[:b - a]) + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, np.uint64)
