"""Text quality by compression: what good text teaches a compressor helps it on good text.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled bad. A document is cut into
pieces, all of them are compressed with either dictionary, and the difference of the two sizes, over their sum, tells
which kind the document resembles. A logistic curve fitted on further labelled rows turns it into a score from 0 to 1;
it also sees how far the text shrinks at all, because text that repeats itself shrinks under any dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm.labelled_pieces import labelled_pieces

PIECE = 1024
DICTIONARY = 112_640
LEVEL = 3


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for data in dictionaries:
        known = zstandard.ZstdCompressionDict(data)
        known.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))
    return out


def _features(texts: list[bytes], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text: normalised size difference, share left after compression, and their product."""
    bad, good = _compressors(dictionaries)
    sizes = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), PIECE):
            piece = text[at : at + PIECE]
            sizes[i] += len(bad.compress(piece)), len(good.compress(piece)), len(piece)
    b, g, n = sizes.T
    difference, left = 10 * (b - g) / (b + g), (b + g) / (2 * n + 20)
    return np.column_stack([difference, left, difference * left])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic curve, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([*[penalty] * (x.shape[1] - 1), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return w


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the weights of the score; without dictionaries every score is `share`."""

    dictionaries: tuple[bytes, bytes] | None
    weights: tuple[float, ...]
    share: float

    def score(self, text: Column) -> Column:
        """Score of each whole text; null texts count as empty."""
        if self.dictionaries is None:
            return F.lit(self.share)
        dictionaries, weights = self.dictionaries, np.array(self.weights)

        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            x = _features([t or b"" for t in column.to_pylist()], dictionaries)
            return pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

        return score(text.cast("binary"))


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = 4000, pieces_per_label: int = 8000, curve_rows: int = 8000) -> QualityModel:
    """Learn from the rows of `labels` (doc_id, quality 0 or 1) and their texts.

    About half of the labelled rows, by hash of the id, go to the dictionaries and the rest to the curve. At most
    `rows_per_label` rows and `pieces_per_label` pieces of each label build the dictionaries, and `curve_rows` rows fit the curve;
    these bounds keep training on the driver small. If either label is missing, the model gives every text the share of
    good rows, or 0.5 without any labels.
    """
    known = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    drawn = [
        known.filter((part == 0) & (F.col("label") == q)).orderBy(F.xxhash64("doc_id", F.lit(1))).limit(rows_per_label) for q in (0, 1)
    ]
    rows = F.broadcast(drawn[0].unionByName(drawn[1])).join(docs.select("doc_id", "text"), "doc_id").select("label", "text")
    pieces = labelled_pieces(rows, [0, 1], PIECE, rows_per_label, pieces_per_label)
    curve = known.filter(part == 1).orderBy(F.xxhash64("doc_id", F.lit(1))).limit(curve_rows)
    counts = dict(known.groupBy("label").count().collect())
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    if not pieces[0] or not pieces[1]:
        return QualityModel(None, (), share)
    dictionaries = tuple(_dictionary(pieces[q]) for q in (0, 1))
    texts = F.broadcast(curve).join(docs.select("doc_id", "text"), "doc_id")
    measure = F.arrow_udf(lambda column: pa.array(_features([t or b"" for t in column.to_pylist()], dictionaries).tolist(), pa.list_(pa.float64())), "array<double>")
    measured = texts.select("label", measure(F.col("text").cast("binary")).alias("x")).collect()
    y = np.array([r.label for r in measured], float)
    if len(set(y.tolist())) < 2:
        return QualityModel(None, (), share)
    return QualityModel(dictionaries, tuple(_fit(np.array([r.x for r in measured]), y).tolist()), share)


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY]
