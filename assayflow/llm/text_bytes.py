"""Vectorised hashing of UTF-8 text inside tasks: many texts side by side in one byte array.

Substrings are hashed with a polynomial over 64-bit byte codes, taken modulo 2**64, so the hash of any substring
follows from two running sums. `mix` spreads the result over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
LONG_WORD = 64
FACTOR = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for reuse up to twice the slice size."""
    known = _powers.get(base)
    if known is not None and len(known) >= n:
        return known[:n]
    size = max(n, SLICE_BYTES + 1)
    out = np.full(size, base, np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if size <= 2 * SLICE_BYTES:
        _powers[base] = out
    return out[:n]


class SubstringHashes:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        self.n = len(data)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(FACTOR, self.n), out=self.sums[1:])
        self.back = powers(INVERSE, self.n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, size: int, step: int = 1) -> np.ndarray:
        """Hashes of the substrings of `size` bytes that start at multiples of `step`, in order."""
        count = max(0, self.n - size + 1)
        return mix((self.sums[size : size + count : step] - self.sums[:count:step]) * self.back[:count:step])


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts side by side, `ends` being the texts' bounds.

    White space separates words. A Chinese or Japanese character starts a word of its own. What is longer than `LONG_WORD` bytes, such
    as Thai or encoded data, is cut into pieces of about eight characters. A piece begins where the bytes around a character
    say so, so the same passage has the same pieces wherever it lies.
    """
    space = SPACES[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = ~space[heads]
    begins |= (data >= 0xE3) & (data <= 0xE9)  # first bytes of U+3000 to U+9FFF
    edges = np.append(np.flatnonzero(begins | space), len(data))
    at = np.flatnonzero(begins[edges[:-1]])
    starts, stops = edges[at], edges[at + 1]
    long = stops - starts > LONG_WORD
    if long.any():
        inside = np.concatenate([np.arange(a + 2, b - 2) for a, b in zip(starts[long], stops[long], strict=True)])
        inside = inside[data[inside] & 0xC0 != 0x80]  # first bytes of characters
        around = mix(sum(data[inside + k].astype(np.uint64) << np.uint64(8 * k + 16) for k in range(-2, 3)))
        cuts = inside[around % np.uint64(8) == 0]
        starts = np.sort(np.concatenate([starts, cuts]))
        stops = np.sort(np.concatenate([stops, cuts]))
    return starts, stops


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets of the rows' ends) of runs of rows of about `most` bytes.

    Texts are never cut: a longer text is a run of its own. Nulls count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
