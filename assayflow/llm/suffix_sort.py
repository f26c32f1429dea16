"""Two-stage suffix sorting of a batch of short segments, and the common prefixes of neighbours.

A suffix is rising when it is smaller than its successor and falling otherwise. Only rising suffixes are sorted
directly. The falling ones follow from them: reading the sorted suffixes bucket by bucket, by first byte and in ascending order,
each suffix puts its falling predecessor at the next free place of that one's own bucket.
"""

from __future__ import annotations

import numpy as np


def suffix_order(data: bytes, bounds: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Positions of suffixes in ascending order; a suffix ends with its segment.

    `bounds` holds the segments' starts and the end of the data; `needed` marks the positions that must be in the
    result. Others appear only where the order of a needed one is derived from them. Equal suffixes lie side by side.
    """
    values = np.frombuffer(data, np.uint8)
    n = len(values)
    if not n:
        return np.zeros(0, np.int64)
    last = np.zeros(n, bool)
    last[bounds[1:] - 1] = True
    # A position's kind is that of the end of its run of equal bytes; a segment's last suffix falls to the empty one.
    turn = last.copy()
    turn[:-1] |= values[:-1] != values[1:]
    turns = np.flatnonzero(turn)
    up = np.zeros(len(turns), bool)
    inner = ~last[turns]
    up[inner] = values[turns[inner]] < values[turns[inner] + 1]
    run = np.searchsorted(turns, np.arange(n))
    rising = up[run]
    # A falling suffix is derived from its successor, so the chain up to the next rising one or the segment's end counts.
    stop = np.where(rising | last, np.arange(n), n)
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    wanted = needed.copy()
    marks = np.zeros(n + 1, np.int64)
    chains = np.flatnonzero(needed)
    np.add.at(marks, chains, 1)
    np.add.at(marks, stop[chains] + 1, -1)
    wanted |= np.cumsum(marks[:-1]) > 0

    ends = np.repeat(bounds[1:], np.diff(bounds))
    direct = np.flatnonzero(rising & wanted)
    stops = ends[direct].tolist()
    keys = [data[a:b] for a, b in zip(direct.tolist(), stops, strict=True)]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    first = values[direct]
    cuts = np.searchsorted(first, np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(found: np.ndarray) -> None:
        """Append positions, in the order given, to the buckets of their first bytes."""
        heads = values[found]
        order = np.argsort(heads, kind="stable")
        found, heads = found[order], heads[order]
        starts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
        for a, b in zip(starts, [*starts[1:], len(found)], strict=True):
            buckets[heads[a]].append(found[a:b])

    def precede(part: np.ndarray) -> None:
        """Place the falling predecessors of sorted suffixes."""
        before = part[part > 0] - 1
        before = before[wanted[before] & ~rising[before] & ~last[before]]
        if len(before):
            place(before)

    ending = np.flatnonzero(last & wanted)  # each precedes an empty suffix, the smallest of all
    if len(ending):
        place(ending)
    out = []
    for c in range(256):
        i = 0
        while i < len(buckets[c]):  # grows while it is read: runs of one byte
            precede(buckets[c][i])
            i += 1
        out += buckets[c]
        part = direct[cuts[c] : cuts[c + 1]]
        if len(part):
            precede(part)
            out.append(part)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def share_prefix(data: bytes, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether the suffixes at a and b, each at least `size` bytes long, have a common prefix of `size` bytes."""
    padded = data + bytes(16)
    words = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = words[shift::8]
        part[:] = np.frombuffer(padded, "<u8", offset=shift, count=min(len(part), (len(padded) - shift) // 8))[: len(part)]
    alive = np.arange(len(a))
    for at in [*range(0, size - 7, 8), *([size - 8] if size % 8 and size >= 8 else [])]:
        alive = alive[words[a[alive] + at] == words[b[alive] + at]]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def repeated_starts(data: bytes, bounds: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The marked starts in suffix order, and a number for each that equals its neighbour's if `size` bytes are shared.

    Every marked start has at least `size` bytes before the end of its segment.
    """
    order = suffix_order(data, bounds, starts)
    order = order[starts[order]]
    if not len(order):
        return order, order
    same = share_prefix(data, order[:-1], order[1:], size)
    return order, np.concatenate([[0], np.cumsum(~same)])
