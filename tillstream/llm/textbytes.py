"""Words and n-grams of UTF-8 text as numpy arrays, one bounded slice of an Arrow batch at a time.

Texts are read in place from the batch's UTF-8 buffer, so no Python string is
made for a text or a word. Positions are byte positions within the slice. A
null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def byte_table(members: bytes) -> np.ndarray:
    """A table of 256 booleans that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


SPACES = byte_table(bytes(SPACE_BYTES))
# Bytes outside words when punctuation is to be ignored: ASCII that is neither letter nor digit.
PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


@dataclass
class Slice:
    """Some consecutive rows of a batch: their bytes, and where each row's text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each row."""
        return segment_sums(values, self.offsets)


@dataclass
class Words:
    """The words of a slice: byte spans, and the range of words that belongs to each row."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty range."""
    kind = np.int64 if values.dtype == bool else values.dtype
    out = np.zeros(len(bounds) - 1, kind)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values[: bounds[-1]], bounds[full], dtype=kind)
    return out


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into runs of rows of about ``limit`` bytes; every row is in one of them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield Slice(at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def find_words(part: Slice, outside: np.ndarray = SPACES) -> Words:
    """Runs of bytes that are not ``outside``; a word never crosses from one text into the next."""
    inside = ~outside[part.data]
    heads = inside.copy()
    heads[1:] &= ~inside[:-1]
    tails = inside.copy()
    tails[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    heads[edges] = inside[edges]
    tails[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(heads), np.flatnonzero(tails) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


def span_hashes(part: Slice, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold`` treats A-Z as a-z."""
    up, down = _Powers.upto(len(part.data) + 1)
    total = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[part.data] * up[:-1], out=total[1:], dtype=np.uint64)
    return mix((total[ends] - total[starts]) * down[starts] + np.uint64(1))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words within a row: its hash, its row and its first word.

    A row with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n = np.diff(bounds)
    kept = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    rows = np.repeat(np.arange(len(n)), kept)
    at = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept) + bounds[:-1][rows]
    end = bounds[1:][rows]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        word = padded[at + step]
        if (n < size).any():
            word = np.where(at + step < end, word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), rows, at


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, ascending within the row."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], rows[new]


def gram_buckets(part: Slice, size: int, bits: int) -> np.ndarray:
    """The bucket of the ``size`` bytes (at most 8) that start at each position, A-Z as a-z; zeros follow the end of a row."""
    data = part.data
    low = data.copy()
    low[(data >= 65) & (data <= 90)] += 32
    padded = np.concatenate([low, np.zeros(size, np.uint8)]).astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for step in range(size):
        following = padded[step : step + len(data)]
        if step:
            # The last bytes of a row do not see the next row.
            ends = (part.offsets[1:, None] - np.arange(1, step + 1)).ravel()
            following = following.copy()
            following[ends[ends >= 0]] = 0
        code = (code << np.uint64(8)) | following
    return ((code + np.uint64(size)) * np.uint64(_BASE) >> np.uint64(64 - bits)).astype(np.int64)
