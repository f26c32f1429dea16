"""Word shingles of whole texts, as 64-bit hashes.

Words are what lies between ASCII white space, with A-Z lower-cased. A text's set holds its distinct runs of `size`
words; a shorter text counts as one run, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from assayflow.llm.text_bytes import SubstringHashes, mix, slices

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows in `data`, and for each row bound the number of words before it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    data = LOWER[data]
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return SubstringHashes(data).of(starts, np.flatnonzero(last) + 1), np.searchsorted(starts, ends)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last, data, ends in slices(column):
        words, bounds = word_hashes(data, ends)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs += words[i : i + len(runs)] * weights[i]
        runs = mix(runs)
        for row in range(last - first):
            a, b = bounds[row], bounds[row + 1]
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * weights[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
