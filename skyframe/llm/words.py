"""Words, lines and shingles of many texts at once, as numpy arrays of 64-bit hashes.

The functions work on the UTF-8 buffer of an Arrow string column.  A block of texts
is hashed in a few vector passes; temporary arrays stay near ``PIECE`` bytes of text
however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Everything in ASCII but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


@dataclass
class Block:
    """Consecutive texts of a column: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, size: int = PIECE) -> Iterator[Block]:
    """Cut a string column into blocks of about `size` bytes; a longer text stands alone.  NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Byte spans and hashes of the words of a block; text i owns words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split(block: Block, separators: bytes = SPACES) -> Words:
    """Maximal runs of bytes outside `separators`; equal runs have equal hashes.  Runs never cross texts."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~byte_set(separators)[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    edge[heads] = inside[heads]
    starts = np.flatnonzero(edge)
    edge = inside.copy()
    edge[:-1] &= ~inside[1:]
    edge[heads[1:] - 1] = inside[heads[1:] - 1]
    ends = np.flatnonzero(edge) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        low, high = starts[at], ends[to - 1]
        power, inverse = power_tables(int(high - low) + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
        hashes[at:to] = (total[ends[at:to] - low] - total[starts[at:to] - low]) * inverse[starts[at:to] - low]
        at = to
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside one text, and the index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + words.hashes[k : k + n]
    last = np.repeat(words.first[1:], words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(out[at]), at
