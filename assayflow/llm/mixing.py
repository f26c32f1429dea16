"""Rates at which to draw documents so that the mix of domains meets target weights.

Documents needn't belong to one domain. A classifier trained on labelled rows reads every text piece by piece, and the
pieces' posterior probabilities, weighted by length, give the share of each domain in the document's words. The rates
minimise the squared distance between the expected words per domain and the targets, with no rate below a floor: a
projected-gradient descent whose steps need only sums over all documents, a few numbers for each domain. The gradient is
scaled by the curvature over the documents that are free to move, so few steps suffice.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.llm.labelled_pieces import labelled_pieces
from assayflow.llm.shingles import SPACE
from assayflow.llm.text_bytes import slices
from assayflow.session import Scratch

CELLS = 1 << 16
PIECE = 256  # bytes judged together
STEPS = 25
TOLERANCE = 1e-6
MISSED = 0.01  # share of all words by which a domain may miss its target without a warning


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A cell for each run of three bytes."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)).astype(np.uint16)


def train_domains(rows: DataFrame, domains: list[str], rows_per_domain: int = 2000, pieces_per_domain: int = 4000) -> np.ndarray:
    """Log-likelihood of each three-byte cell in each domain, from a bounded sample of labelled rows (text, label).

    A domain without labelled text has NaN, and no text belongs to it. Where no domain has any, all are alike.
    """
    pieces = labelled_pieces(rows, domains, PIECE, rows_per_domain, pieces_per_domain)
    counts = np.full((len(domains), CELLS), 0.05)
    for k, domain in enumerate(domains):
        for piece in pieces[domain]:
            if len(piece) > 2:
                counts[k] += np.bincount(_trigrams(np.frombuffer(piece, np.uint8)), minlength=CELLS)
    taught = counts.max(axis=1) >= 1
    table = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    if taught.any():
        table[~taught] = np.nan
    return table


def domain_words(text: Column, table: np.ndarray) -> Column:
    """Expected number of words of each domain in a text; null texts have none."""
    width = len(table)
    taught = np.flatnonzero(~np.isnan(table[:, 0]))

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), width))
        for first, last, data, ends in slices(column):
            if len(data) < 3:
                data = np.concatenate([data, np.full(3 - len(data), 32, np.uint8)])
            cells = _trigrams(data)
            starts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(ends[:-1], ends[1:], strict=True)] or [ends[:0]])
            if not len(starts):
                continue
            row = np.searchsorted(ends, starts, "right") - 1
            stops = np.minimum(starts + PIECE, ends[row + 1])
            word = ~SPACE[data]
            begins = word.copy()
            begins[1:] &= ~word[:-1]
            begins[ends[:-1][ends[:-1] < len(data)]] = word[ends[:-1][ends[:-1] < len(data)]]
            words = np.concatenate([[0], np.cumsum(begins)])
            score = np.full((len(starts), width), -np.inf)
            for k in taught:
                sums = np.concatenate([[0.0], np.cumsum(table[k][cells], dtype=np.float64)])
                a, b = np.minimum(starts, len(cells)), np.clip(stops - 2, np.minimum(starts, len(cells)), len(cells))
                score[:, k] = sums[b] - sums[a]
            share = np.exp(score - score.max(axis=1, keepdims=True))
            share *= ((words[stops] - words[starts]) / share.sum(axis=1))[:, None]
            np.add.at(out, first + row, share)
        return pa.array(list(out), pa.list_(pa.float64()))

    return measure(text)


def _rate(words: Column, steps: list[np.ndarray], floor: float) -> Column:
    """The rate after all steps so far: each moves it along the document's shares, and never below the floor."""
    total = F.aggregate(words, F.lit(0.0), lambda s, x: s + x)
    rate = F.lit(max(1.0, floor))
    for step in steps:
        move = sum((words[k] * float(g) for k, g in enumerate(step)), F.lit(0.0)) / F.greatest(total, F.lit(1.0))
        rate = F.greatest(F.lit(floor), rate - move)
    return rate


def fit_rates(words: DataFrame, targets: dict[str, float], floor: float = 0.0) -> list[np.ndarray]:
    """The steps that take the rates of `words` (an array column `domain_words`) from 1 to the solution.

    Targets are the weights times the total number of words, or, with a floor of 1, times the smallest total at which no domain
    need shrink. A domain without any words can't reach its target; the others still reach theirs. Each missed target is
    told in a warning.
    """
    weights = list(targets.values())
    k = len(weights)
    share = np.array(weights, float) / sum(weights)
    steps: list[np.ndarray] = []
    goal = None
    for _ in range(STEPS):
        rated = words.select(F.col("domain_words").alias("words"), _rate(F.col("domain_words"), steps, floor).alias("rate"))
        total = F.greatest(F.aggregate("words", F.lit(0.0), lambda s, x: s + x), F.lit(1.0))
        free = F.when(F.col("rate") > floor, 1.0).otherwise(0.0) if steps else F.lit(1.0)
        sums = [F.sum(F.col("words")[i] * F.col("rate")) for i in range(k)]
        bends = [F.sum(F.col("words")[i] * F.col("words")[j] / total * free) for i in range(k) for j in range(k)]
        row = np.array([x or 0.0 for x in rated.agg(*[c.alias(f"c{i}") for i, c in enumerate([*sums, *bends])]).first()])
        now, bend = row[:k], row[k:].reshape(k, k)
        if goal is None:
            goal = share * (max(n / s for n, s in zip(now, share, strict=True) if s > 0) if floor >= 1 else now.sum())
            held = now > 0
        off = now - goal
        if np.abs(off * held).max() <= TOLERANCE * max(1.0, goal.sum()):
            break
        steps.append(np.linalg.lstsq(bend + np.eye(k) * 1e-9 * max(1.0, np.trace(bend)), off * held, rcond=None)[0])
    for domain, miss in zip(targets, off, strict=True):
        if abs(miss) > MISSED * goal.sum():
            warnings.warn(f"the mix misses the target of {domain} by {miss:+.0f} of {goal.sum():.0f} words", stacklevel=2)
    return steps


def measure_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """`docs` (text) with `domain_words`, the expected words of each domain in order. `labelled` (text, label) teaches them."""
    return docs.withColumn("domain_words", domain_words(F.col("text"), train_domains(labelled, domains)))


def with_rates(measured: DataFrame, words: DataFrame, targets: dict[str, float], floor: float = 0.0) -> DataFrame:
    """`measured` with the column `rate`. `words` is its column `domain_words`, written, since every step reads it."""
    steps = fit_rates(words, targets, floor)
    return measured.withColumn("rate", _rate(F.col("domain_words"), steps, floor))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], floor: float = 0.0) -> DataFrame:
    """`docs` (text) with `domain_words`, the expected words of each target domain in order, and `rate`.

    A rate of 0.5 means that every other such document is drawn, 2 that each is drawn twice. `labelled` (text, label)
    teaches the domains; labels outside `targets` and null labels are left out. With `floor` 1 nothing is left out of the
    mix: scarce domains are repeated instead. Null and empty texts have no words and keep the rate 1. Repeated rows each
    count. Columns named domain_words or rate are replaced. A target that can't be reached gives a warning.

    Texts are read once to fit the rates and once more with the result, so that they need not be written in between.
    """
    measured = measure_domains(docs, labelled, list(targets))
    with Scratch(docs.sparkSession) as scratch:
        return with_rates(measured, scratch.keep(measured.select("domain_words")), targets, floor)
