"""Merkle manifest of a dataset: one digest for all rows, and short proofs that a row belongs to it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a tree above them. Eight
neighbours have one parent. Trees are stored in blocks, aligned subtrees of up to 4,096 leaves by default, and the roots
of the blocks are the leaves of the next blocks, so every step is a grouping of bounded size.

Within a block the nodes lie in van Emde Boas order: the subtree is split at half its height, the top part is
stored first and each part below follows as one piece, all of them laid out the same way. A path to the root
thus touches few pieces whatever the size of a cache or disk page.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.positions import with_positions
from ehrspark.llm.storage import stored

FANOUT = 8
HEX = 64
RUN = FANOUT * HEX

BLOCKS = "tree string, block long, size long, nodes binary, root string, keys array<long>, presented array<string>"
PATHS = "tree string, block long, slots array<int>, others array<string>, subroot string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns in order, each ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Manifest(NamedTuple):
    """Stored blocks of the groups' trees and of the tree above them, lowest level first.

    ``subroots`` has the ``tree``, root ``digest`` and ``position`` of each group; ``root`` is None without rows.
    ``height`` is that of a full block above its leaves.
    """

    levels: list[DataFrame]
    above: list[DataFrame]
    subroots: DataFrame
    root: str | None
    height: int


def manifest(leaves: DataFrame, height: int = 4) -> Manifest:
    """The trees over ``leaves (tree, key, digest)``, ordered by ``key`` within each ``tree``.

    Trees come in the order of their names' bytes, a null one first. A ``presented`` column may hold
    digests to be checked against the manifest in place of the rows' own. Rows with equal keys are all leaves,
    in the order of their digests; a null key comes first.
    """
    presented = F.col("presented") if "presented" in leaves.columns else F.lit(None)
    rows = stored(leaves.select(F.col("tree").cast("string"), F.col("key").cast("long"), "digest", presented.cast("string").alias("presented")), "leaves")
    levels = _blocks(with_positions(rows, "tree", "key", "digest"), height)
    named = _roots(levels, height).select(F.lit("").alias("all"), "tree", "digest")
    subroots = stored(with_positions(named, "all", "tree"), "subroots")
    nothing = [F.lit(None).cast("long").alias("key"), F.lit(None).cast("string").alias("presented")]
    above = _blocks(subroots.select(F.col("all").alias("tree"), "position", "group_size", "digest", *nothing), height)
    root = _roots(above, height).first()
    return Manifest(levels, above, subroots, root.digest if root else None, height)


def checked(of: Manifest) -> DataFrame:
    """``key, leaf, subroot, root, proof_sha256, folded_root, verified`` of every leaf of a manifest.

    A proof lists the other nodes of the leaf's run, then those of its parent's run, and so on to the root;
    ``proof_sha256`` digests their hex texts. ``folded_root`` follows from the presented digest, or the leaf's
    own where none was presented, and the proof. The row is ``verified`` if that is the root.
    """
    alone = of.subroots.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("others"), F.lit("").alias("subroot")
    )
    places = _leaf_paths(_with_paths(of.above, alone, of.height), of.height).select("block", "slots", "others")
    trees = of.subroots.join(places, F.col("position") == F.col("block")).select("tree", "slots", "others", F.col("digest").alias("subroot"))
    blocks = _with_paths(of.levels, trees, of.height)
    height = of.height
    rows = blocks.groupBy("tree", "block").applyInArrow(lambda rows: _proofs(rows, height), "key long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(of.root).cast("string")
    return rows.select("key", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def _blocks(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Blocks over ``nodes (tree, position, group_size, digest, key, presented)``, level by level."""
    levels, full = [], FANOUT**height
    while True:
        cut = nodes.withColumn("block", F.expr(f"position div {full}"))
        levels.append(stored(cut.groupBy("tree", "block").applyInArrow(lambda rows: _block(rows, height), BLOCKS), "blocks"))
        higher = levels[-1].where(F.col("size") > full)
        if higher.isEmpty():
            return levels
        size = F.ceil(F.col("size") / full).alias("group_size")
        nothing = [F.lit(None).cast("long").alias("key"), F.lit(None).cast("string").alias("presented")]
        nodes = higher.select("tree", F.col("block").alias("position"), size, F.col("root").alias("digest"), *nothing)


def _roots(levels: list[DataFrame], height: int) -> DataFrame:
    """The root ``digest`` of every ``tree``, from the level where one block holds all of it."""
    return reduce(DataFrame.unionByName, [b.where(F.col("size") <= FANOUT**height).select("tree", F.col("root").alias("digest")) for b in levels])


def _with_paths(levels: list[DataFrame], trees: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the way from each one's root up: its place in every run, and the others there.

    ``trees`` holds that way for the roots of whole trees, with their ``subroot``.
    """
    blocks, carried, full = None, None, FANOUT**height
    for level in reversed(levels):
        same = F.col("b.tree").eqNullSafe(F.col("t.tree"))
        path = ["b.*", "t.slots", "t.others", "t.subroot"]
        blocks = level.where(F.col("size") <= full).alias("b").join(trees.alias("t"), same).select(*path)
        if carried is not None:
            same = same & (F.col("b.block") == F.col("t.block"))
            blocks = blocks.unionByName(level.where(F.col("size") > full).alias("b").join(carried.alias("t"), same).select(*path))
        carried = _leaf_paths(blocks, height)
    return blocks


def _leaf_paths(blocks: DataFrame, height: int) -> DataFrame:
    """The way up from every leaf of ``blocks``; ``block`` is the leaf's position."""
    return blocks.groupBy("tree", "block").applyInArrow(lambda rows: _extended(rows, height), PATHS)


@cache
def van_emde_boas(height: int) -> list[np.ndarray]:
    """Addresses of the nodes of a full subtree in van Emde Boas order, by depth from its root."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    upper = (height + 1) // 2
    top, bottom = van_emde_boas(upper - 1), van_emde_boas(height - upper)
    top_size, bottom_size = (sum(map(len, part)) for part in (top, bottom))
    starts = top_size + np.arange(FANOUT**upper) * bottom_size
    return [*top, *[(starts[:, None] + depth).ravel() for depth in bottom]]


def _levels_above(leaves: int, size: int, height: int) -> int:
    """Levels above the leaves of a block: up to the tree's root, or all of a block that is part of a tree."""
    return height if size > FANOUT**height else next(h for h in range(height + 1) if FANOUT**h >= leaves)


def _block(rows: pa.Table, height: int) -> pa.Table:
    rows = rows.sort_by("position")
    size, level = rows["group_size"][0].as_py(), "".join(rows["digest"].to_pylist())
    addresses = van_emde_boas(_levels_above(len(rows), size, height))
    nodes = np.zeros((sum(map(len, addresses)), 32), np.uint8)
    for places in reversed(addresses):
        nodes[places[: len(level) // HEX]] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, 32)
        root, level = level, "".join(sha256(level[i : i + RUN].encode()).hexdigest() for i in range(0, len(level), RUN))
    return pa.table(
        {
            "tree": rows["tree"][:1],
            "block": rows["block"][:1],
            "size": pa.array([size], pa.int64()),
            "nodes": pa.array([nodes.tobytes()], pa.binary()),
            "root": pa.array([root], pa.string()),
            "keys": pa.array([rows["key"].to_pylist()], pa.list_(pa.int64())),
            "presented": pa.array([rows["presented"].to_pylist()], pa.list_(pa.string())),
        }
    )


class _Subtree:
    """A stored block, its path above, and the proofs of its leaves."""

    def __init__(self, row: dict, height: int):
        self.row, self.leaves = row, len(row["keys"])
        nodes, count, self.levels = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32), self.leaves, []
        for places in reversed(van_emde_boas(_levels_above(count, row["size"], height))):
            self.levels.append(nodes[places[:count]].tobytes().hex())
            count = -(-count // FANOUT)

    def leaf(self, i: int) -> str:
        return self.levels[0][i * HEX : (i + 1) * HEX]

    def proof(self, i: int) -> tuple[list[int], list[str]]:
        """Leaf i's and its ancestors' places in their runs, and the digests of the others there."""
        slots, others = [], []
        for level in self.levels[:-1]:
            i, own = divmod(i, FANOUT)
            run = level[i * RUN : (i + 1) * RUN]
            slots.append(own)
            others.append(run[: own * HEX] + run[(own + 1) * HEX :])
        return slots + self.row["slots"], others + self.row["others"]


def folded(digest: str, slots: Sequence[int], others: Sequence[str]) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for own, rest in zip(slots, others, strict=True):
        digest = sha256((rest[: own * HEX] + digest + rest[own * HEX :]).encode()).hexdigest()
    return digest


def _extended(rows: pa.Table, height: int) -> pa.Table:
    block = _Subtree(rows.to_pylist()[0], height)
    slots, others = zip(*map(block.proof, range(block.leaves)))
    first = block.row["block"] * FANOUT**height
    return pa.table(
        {
            "tree": pa.array([block.row["tree"]] * block.leaves, pa.string()),
            "block": pa.array(range(first, first + block.leaves), pa.int64()),
            "slots": pa.array(slots, pa.list_(pa.int32())),
            "others": pa.array(others, pa.list_(pa.string())),
            "subroot": pa.array([block.row["subroot"]] * block.leaves, pa.string()),
        }
    )


def _proofs(rows: pa.Table, height: int) -> pa.Table:
    block = _Subtree(rows.to_pylist()[0], height)
    leaves, proofs, roots = [], [], []
    for i, presented in enumerate(block.row["presented"]):
        slots, others = block.proof(i)
        leaves.append(block.leaf(i))
        proofs.append(sha256("".join(others).encode()).hexdigest())
        roots.append(folded(leaves[-1] if presented is None else presented, slots, others))
    return pa.table(
        {
            "key": pa.array(block.row["keys"], pa.int64()),
            "leaf": leaves,
            "subroot": [block.row["subroot"]] * block.leaves,
            "proof_sha256": proofs,
            "folded_root": roots,
        }
    )
