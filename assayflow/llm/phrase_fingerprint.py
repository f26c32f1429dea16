"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest run of bytes that is not in the dictionary yet, as
a compressor of that family does. Texts that would compress well together share many phrases. The fingerprint keeps the
`KEPT` smallest hashes of the phrase set, and the likeness of two fingerprints estimates the overlap of the two sets
(Jaccard). Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from assayflow.llm.text_bytes import SubstringHashes, slices

KEPT = 128


def phrases(text: str) -> dict[str, None]:
    """The distinct phrases of a text in order; an unfinished last phrase is one that is known already."""
    known: dict[str, None] = {}
    phrase = ""
    for symbol in text:
        phrase += symbol
        if phrase not in known:
            known[phrase] = None
            phrase = ""
    return known


def _fingerprints(column: pa.Array) -> pa.Array:
    out = []
    for first, last, data, ends in slices(column):
        raw = data.tobytes()
        lengths, counts = [], []
        for row in range(last - first):
            known = phrases(raw[ends[row] : ends[row + 1]].decode("latin-1"))
            lengths.append(np.fromiter(map(len, known), np.int64, len(known)))
            counts.append(len(known))
        stops = np.concatenate([np.cumsum(x) + ends[row] for row, x in enumerate(lengths)])
        hashes = (SubstringHashes(data).of(stops - np.concatenate(lengths), stops) >> np.uint64(32)).astype(np.uint32)
        bounds = np.cumsum([0, *counts])
        out += [np.unique(hashes[a:b])[:KEPT].astype(">u4").tobytes().hex() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(out, pa.string())


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text, eight hexadecimal digits for each hash; "" for null and empty texts."""
    return F.arrow_udf(_fingerprints, "string")(text)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
        x, y = (np.frombuffer(bytes.fromhex(s or ""), ">u4") for s in (x, y))
        least = np.union1d(x, y)
        if len(x) == KEPT or len(y) == KEPT:  # beyond the shorter list nothing is known of one of the sets
            least = least[:KEPT]
        both = np.intersect1d(x, y, assume_unique=True)
        out.append(float(np.isin(least, both).mean()) if len(least) else 1.0)
    return pa.array(out, pa.float64())


def likeness(a: Column, b: Column) -> Column:
    """Estimated overlap of two texts' phrase sets, 0 to 1, from their fingerprints; two empty texts are alike."""
    return F.arrow_udf(_likeness, "double")(a, b)
