"""The trie of conversation beginnings: which turns conversations share, and how many tokens sharing saves.

A node stands for one distinct sequence of first turns, and every conversation that begins with it is a member. The
digest of a sequence follows from that of the sequence before and the next turn, so the text of a conversation is read once
and never held whole.

Sums over subtrees need a node and its descendants in one place, and the first nodes have most conversations below them.
So nodes are dealt into tiers by the power of `CROWD` that their number of members reaches, and inside a tier into shards: the
connected parts, each below one topmost node. That node has at most `CROWD` times the members of any other in its shard, so
a shard holds at most `CROWD` nodes of one depth, whatever the size of the input. Tiers are added up from the smallest; the
sums of a shard's topmost node go to its parent in a higher tier.

Inside a shard each digest gets a slot by a minimal perfect hash, confirmed on the digest stored there. Counts are
scattered into flat arrays, and each depth, from the lowest, is added to the slots of its parents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.digests import digest_groups
from assayflow.llm.text_bytes import mix
from assayflow.session import Scratch, cut_lineage

CROWD = 4096
BATCH_NODES = 1 << 16
ROOT = bytes(16)
NO_PARENT = b"\xff" * 16


class PerfectHash:
    """Slots 0 to n - 1 for n distinct 16-byte digests, given as rows of two integers.

    Digests that meet no other at their place take the next free slots; the rest try again on a level of their own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        taken, left = 0, digests
        while len(left):
            if len(self.levels) == 64:
                raise ValueError("digests are not distinct")
            size = 2 * len(left)
            place = self._place(left, len(self.levels), size)
            single = np.bincount(place, minlength=size) == 1
            self.levels.append((single, np.cumsum(single) - 1 + taken))
            taken += int(single.sum())
            left = left[~single[place]]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(digests[:, 0] + np.uint64(level)) ^ digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; a strange digest gets -1 or the slot of another."""
        out = np.full(len(digests), -1)
        open_rows = np.arange(len(digests))
        for level, (single, slot) in enumerate(self.levels):
            place = self._place(digests[open_rows], level, len(single))
            hit = single[place]
            out[open_rows[hit]] = slot[place[hit]]
            open_rows = open_rows[~hit]
        return out


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x or NO_PARENT for x in column.to_pylist()), np.uint64).reshape(-1, 2)


def subtree_sums(nodes: pa.Table) -> pa.Table:
    """`nodes` of whole shards with n_children, n_leaves and saved_tokens over their subtrees, those of lower tiers included."""
    own, above = _digests(nodes["node"]), _digests(nodes["parent"])
    index = PerfectHash(own)
    at, up = index.slots(own), index.slots(above)
    stored = np.empty_like(own)
    stored[at] = own
    up[(stored[up] != above).any(axis=1)] = -1
    depth, words, members, *lower = (nodes[c].to_numpy() for c in ("depth", "words", "n_convs", "children_below", "leaves_below", "saved_below"))
    parent = np.empty(len(at), np.int64)
    parent[at] = up
    children, leaves, saved = (np.empty(len(at), np.int64) for _ in range(3))
    for out, values in zip((children, leaves, saved), lower, strict=True):
        out[at] = values
    np.add.at(children, up[up >= 0], 1)
    leaves += children == 0
    saved[at] += (members - 1) * words
    order = at[np.argsort(-depth, kind="stable")]
    order = order[parent[order] >= 0]
    deep = np.empty(len(at), np.int64)
    deep[at] = depth
    for level in np.split(order, np.flatnonzero(np.diff(deep[order])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    out = nodes.select(["node", "parent", "shard", "conv_id", "depth", "n_convs"])
    for name, values in (("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved)):
        out = out.append_column(name, pa.array(values[at]))
    return out


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by shard; several whole shards are worked on together."""
    held: pa.Table | None = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]) if held else new
        if len(held) >= BATCH_NODES:
            shards = _digests(held["shard"])
            edges = np.flatnonzero((shards[1:] != shards[:-1]).any(axis=1))
            if len(edges):
                yield from subtree_sums(held[: edges[-1] + 1]).to_batches()
                held = held[edges[-1] + 1 :]
    if held:
        yield from subtree_sums(held).to_batches()


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns ordered by conversation and place to one row per conversation: digests of all its beginnings, words of each last turn."""
    current, path, words = None, [], []
    schema = pa.schema({"conv_id": pa.int64(), "path": pa.list_(pa.binary()), "words": pa.list_(pa.int64())})
    for batch in batches:
        done = []
        for conv, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv != current:
                if current is not None:
                    done.append((current, path, words))
                current, path, words = conv, [ROOT], [0]
            if is_turn:
                who, what = role.encode(), text.encode()
                path.append(blake2b(path[-1] + len(who).to_bytes(8) + who + what, digest_size=16).digest())
                words.append(len(what.split()))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((current, path, words), schema, strict=True)], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text), the empty one included.

    conv_id (the smallest member) and depth name the node, parent_conv_id names the parent. n_convs counts members, n_children the
    nodes one turn longer, n_leaves the childless nodes of the subtree, and saved_tokens the words that members needn't
    repeat there, node by node. ends_sha256 digests the ids of the members that end here, ascending and joined by commas.

    Turns are ordered by `turn`, nulls first, then by role and text; a null role or text is an empty one, and repeated rows are
    repeated turns. Rows without a conv_id belong to no conversation. `conversations` (conv_id) names further ones, which may
    have no turns. Other columns are ignored. Without any conversation there is no node.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    rows = rows.filter("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text")

    with Scratch(turns.sparkSession) as scratch:
        followed = ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(_follow, "conv_id bigint, path array<binary>, words array<bigint>")
        paths = scratch.keep(followed)
        steps = paths.select("conv_id", F.posexplode("path").alias("depth", "node"))
        frequent = scratch.keep(steps.groupBy("node").agg(F.count("*").alias("n")).filter(F.col("n") > CROWD))
        bounds = [CROWD]
        most = frequent.agg(F.max("n")).first()[0] or 0
        while bounds[-1] < most:
            bounds.append(bounds[-1] * CROWD)
        tier = sum(((F.col("n") > b).cast("int") for b in bounds), F.lit(0))
        # Members only get fewer with depth, so the frequent beginnings of a conversation are its first ones.
        high = steps.join(frequent, "node").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(-tier, "depth"))).alias("high"))
        tiers = F.concat(F.transform(F.coalesce("high", F.array()), lambda x: -x["col1"]), F.array_repeat(F.lit(0), F.size("path") - F.coalesce(F.size("high"), F.lit(0))))
        tiered = paths.join(high, "conv_id", "left").select("conv_id", "path", "words", tiers.alias("tiers"))
        places = F.transform(
            "path",
            lambda x, i: F.struct(
                x.alias("node"),
                F.when(i > 0, F.get("path", i - 1)).alias("parent"),
                i.cast("long").alias("depth"),
                F.get("words", i).alias("words"),
                F.get("tiers", i).alias("tier"),
                F.element_at("path", F.array_position("tiers", F.get("tiers", i)).cast("int")).alias("shard"),
            ),
        )
        same = ("parent", "depth", "words", "tier", "shard")
        nodes = scratch.keep(
            tiered.select("conv_id", F.explode(places).alias("p"))
            .groupBy("p.node")
            .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.first(f"p.{c}").alias(c) for c in same])
        )

        summed = None
        below = ("children_below", "leaves_below", "saved_below")
        for k in range(len(bounds)):
            part = nodes.filter(F.col("tier") == k)
            if summed is None:
                part = part.withColumns({c: F.lit(0).cast("long") for c in below})
            else:
                tops = summed.filter("node = shard").groupBy(F.col("parent").alias("node"))
                lower = tops.agg(*[x.alias(c) for x, c in zip((F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")), below, strict=True)])
                part = part.join(lower, "node", "left").fillna(0, list(below))
            part = part.drop("tier").repartition("shard").sortWithinPartitions("shard")
            kept = scratch.keep(
                part.mapInArrow(
                    _sum_shards,
                    "node binary, parent binary, shard binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint",
                )
            )
            summed = kept if summed is None else summed.unionByName(kept)

        ends = digest_groups(paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.col("conv_id").cast("string").alias("id")), "node", ["conv_id"], "id", "sha256", ",")
        parents = summed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        found = summed.join(ends, "node", "left").join(parents, "parent", "left")
        none = F.sha2(F.lit(b""), 256)
        return cut_lineage(
            found.select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", none).alias("ends_sha256")
            )
        )
