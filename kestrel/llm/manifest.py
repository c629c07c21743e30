"""A Merkle manifest of a table, and multiproofs that its rows are in it.

Rows are leaves of one binary tree for each group, in order; the roots of these trees are
the leaves of a last one, whose root stands for the whole table.  Change a row and no
proof of it leads to the root any more.

Many rows are proven at once.  Each part of the leaves works out which nodes it can derive
from its own leaves and which it lacks, level by level; only the lacking ones are looked
up, once for the part.  Then it derives the nodes between, which its rows share, and spells
out the proof of each row.

Hashes are SHA-256; a node is the hash of its children's hexadecimal digests, one after the
other.  The last node of a level may have a single child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import written
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.operators.relational import number_rows
from kestrel.session import ship_library

#: Levels that one task builds over a stretch of a tree, and leaves in one part of a proof.
LEVELS, PART = 10, 4096
#: The tree over the roots of the others.
TOP = 0


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the kept columns of each row, its number, tree, place ``at`` in the tree,
    the tree's ``size`` in leaves and the ``leaf`` hash.  ``nodes``: tree, level (0 for
    leaves), at, hash.  ``trees``: how many groups there are."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def row_hash(*columns: Column) -> Column:
    """Hash of a row: of each value its length in bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` of them."""
    return int(size - 1).bit_length()


def _hash(*digests: bytes) -> bytes:
    return sha256(b"".join(digests)).hexdigest().encode()


def _parents(digests: list[bytes]) -> list[bytes]:
    return [_hash(*digests[i:i + 2]) for i in range(0, len(digests), 2)]


def _hex(column: pa.ChunkedArray) -> list[bytes]:
    return [x.hex().encode() for x in column.to_pylist()]


NODES = "tree bigint, level int, at bigint, hash binary"


def _stretch(level: int):
    """An Arrow function: the nodes above a stretch of nodes of ``level``."""
    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, size, at = nodes["tree"][0].as_py(), nodes["size"][0].as_py(), nodes["at"][0].as_py()
        digests, found = _hex(nodes["hash"]), []
        for up in range(level + 1, min(level + LEVELS, height(size)) + 1):
            digests, at = _parents(digests), at // 2
            found += [(tree, up, at + i, bytes.fromhex(d.decode())) for i, d in enumerate(digests)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)]
                        if found else [[], [], [], []], names=["tree", "level", "at", "hash"]).cast(
                            pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("at", pa.int64()), ("hash", pa.binary())]))

    return build


def _all_nodes(leaves: DataFrame, largest: int) -> DataFrame:
    """The nodes of all trees from their (tree, size, at, hash) leaves; ``largest``: the most leaves of a tree."""
    nodes = leaves.select("tree", F.lit(0).alias("level"), "at", "hash")
    below = leaves
    for level in range(0, height(largest), LEVELS):
        above = written(below.where(F.col("size") > 2**level).groupBy("tree", F.floor(F.col("at") / 2**LEVELS).alias("stretch"))
                        .applyInArrow(_stretch(level), NODES), "nodes")
        nodes = nodes.unionByName(above)
        sizes = leaves.groupBy("tree").agg(F.first("size").alias("size"))
        below = above.where(F.col("level") == level + LEVELS).join(broadcast_if_small(sizes), "tree")
    return nodes


def build_manifest(docs: DataFrame, leaf: Column, group: str, order: str, keep: Sequence[str]) -> Manifest:
    """The manifest of ``docs``, one tree for each value of ``group``, null first.

    Leaves are in order of ``order``, nulls first, and rows that tie there in order of their
    hash.  Repeated rows are leaves of their own.
    """
    spark = docs.sparkSession
    ship_library(spark)
    hashed = written(docs.select(F.struct(*keep).alias("kept"), F.col(group).alias("group"), F.col(order).alias("place"),
                                 F.unhex(leaf).alias("leaf")), "leaves")
    numbered = number_rows(hashed, [F.col(c).asc_nulls_first() for c in ("group", "place", "leaf")], "number")
    groups = written(numbered.groupBy(F.col("group").alias("of")).agg(F.min("number").alias("first"), F.count("*").alias("size")), "groups")
    trees = written(number_rows(groups, [F.col("first")], "tree"), "trees")
    leaves = written(numbered.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("of")))
                     .select("kept", "number", "tree", (F.col("number") - F.col("first")).alias("at"), "size", "leaf"), "placed-leaves")
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = _all_nodes(leaves.select("tree", "size", "at", F.col("leaf").alias("hash")), largest)
    levels = F.ceil(F.log2("size")).cast("int")
    roots = nodes.where("at = 0").join(broadcast_if_small(trees.select("tree", levels.alias("level"))), ["tree", "level"])
    top = written(roots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"),
                               (F.col("tree") - 1).alias("at"), "hash"), "roots")
    return Manifest(leaves, nodes.unionByName(_all_nodes(top, count)), count)


def _lacking(at: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(level, places) of the nodes that the leaves ``at`` need and cannot derive."""
    for level in range(height(size)):
        beside = at ^ 1
        yield level, np.setdiff1d(beside[beside < size], at)
        at, size = np.unique(at >> 1), -(-size // 2)


def _coordinates(trees: int):
    """An Arrow function: the nodes that a part lacks, each once."""
    def lacking(part: pa.Table) -> pa.Table:
        tree, at, size = (part[c].to_numpy() for c in ("tree", "at", "size"))
        own = np.unique(tree)
        found = [(t, *x) for t in own for x in _lacking(np.unique(at[tree == t]), int(size[tree == t][0]))]
        found += [(TOP, *x) for x in _lacking(own - 1, trees)]
        counts = [len(places) for _, _, places in found]
        return pa.table({"part": pa.repeat(part["part"][0], sum(counts)),
                         "tree": np.repeat(np.array([t for t, _, _ in found], np.int64), counts),
                         "level": np.repeat(np.array([n for _, n, _ in found], np.int32), counts),
                         "at": np.concatenate([p for _, _, p in found] or [np.zeros(0, np.int64)]).astype(np.int64)})

    return lacking


def _climb(at: list[int], digests: list[bytes], size: int, fetched: dict[tuple[int, int], bytes]) -> tuple[list[dict[int, bytes]], bytes]:
    """All nodes that a part knows of a tree, by level and place, and the tree's root."""
    known, levels = dict(zip(at, digests, strict=True)), []
    for level in range(height(size)):
        for place in list(known):
            if (place ^ 1) < size and place ^ 1 not in known:
                known[place ^ 1] = fetched[level, place ^ 1]
        levels.append(known)
        known = {up: _hash(*[known[x] for x in (2 * up, 2 * up + 1) if x in known]) for up in {x >> 1 for x in known}}
        size = -(-size // 2)
    return levels, next(iter(known.values()))


def _siblings(levels: list[dict[int, bytes]], at: int) -> list[tuple[bytes, bytes]]:
    """For each level what stands left and right of the path from ``at`` to the root."""
    found = []
    for known in levels:
        beside = known.get(at ^ 1, b"")
        found.append((beside, b"") if at & 1 else (b"", beside))
        at >>= 1
    return found


def _proofs(trees: int):
    """An Arrow function: the proofs of a part's leaves, and where their claims lead."""
    def prove(part: pa.Table, fetched: pa.Table) -> pa.Table:
        nodes: dict[int, dict[tuple[int, int], bytes]] = {}
        for tree, level, at, digest in zip(*[fetched[c].to_pylist() for c in ("tree", "level", "at")], _hex(fetched["hash"]), strict=True):
            nodes.setdefault(tree, {})[level, at] = digest
        part = part.sort_by("tree")
        tree, at, size = (part[c].to_numpy() for c in ("tree", "at", "size"))
        leaves, claims = _hex(part["leaf"]), _hex(part["claimed"])
        own, first = np.unique(tree, return_index=True)
        ends = [*first[1:].tolist(), len(tree)]
        climbed = [_climb(at[i:j].tolist(), leaves[i:j], int(size[i]), nodes.get(t, {})) for t, i, j in zip(own.tolist(), first.tolist(), ends, strict=True)]
        top, root = _climb((own - 1).tolist(), [x for _, x in climbed], trees, nodes.get(TOP, {}))
        rows = []
        for t, (levels, subroot), i, j in zip(own.tolist(), climbed, first.tolist(), ends, strict=True):
            above = _siblings(top, t - 1)
            for place, claim in zip(at[i:j].tolist(), claims[i:j], strict=True):
                path = _siblings(levels, place) + above
                for left, right in path:
                    claim = _hash(left, claim, right)
                rows.append((subroot, root, _hash(*[x for pair in path for x in pair]), claim))
        columns = [pa.array([x.decode() for x in column], pa.string()) for column in zip(*rows)]
        return pa.table([part["kept"], pa.array([x.decode() for x in leaves], pa.string()), *columns],
                        names=["kept", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return prove


def prove_rows(manifest: Manifest, claims: DataFrame) -> DataFrame:
    """The kept columns of ``claims`` with leaf, subroot, root, proof_sha256, folded_root and verified.

    ``claims``: some or all rows of ``manifest.leaves`` with a column ``claimed``, the hash
    (binary) that the row has now.  ``proof_sha256`` is the hash of the nodes beside the
    row's path, from the leaf up; ``folded_root`` is where the claim leads along that path.
    """
    parts = claims.withColumn("part", F.floor(F.col("number") / PART))
    needed = written(parts.select("part", "tree", "at", "size").groupBy("part")
                     .applyInArrow(_coordinates(manifest.trees), "part bigint, tree bigint, level int, at bigint"), "coordinates")
    fetched = written(manifest.nodes.join(broadcast_if_small(needed), ["tree", "level", "at"]).select("part", "tree", "level", "at", "hash"), "fetched")
    schema = f"kept {claims.schema['kept'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = parts.select("part", "kept", "tree", "at", "size", "leaf", "claimed").groupBy("part") \
        .cogroup(fetched.groupBy("part")).applyInArrow(_proofs(manifest.trees), schema)
    return proven.select("kept.*", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def check_rows(docs: DataFrame, columns: Sequence[str], received: Sequence[str], group: str, order: str,
               keep: Sequence[str]) -> DataFrame:
    """Build the manifest of ``docs`` and check each row as it was received against it.

    ``columns`` are hashed into the manifest, with trees by ``group`` in order of ``order``;
    ``received`` names the columns that hold the received values, in the same order.  See
    ``prove_rows`` for the result.  An empty table has an empty one.
    """
    changed = F.lit(False)
    for now, then in zip(received, columns, strict=True):
        changed = changed | ~F.col(now).eqNullSafe(F.col(then))
    # Texts are long: rows that came unchanged are hashed once.
    now = F.when(changed, F.unhex(row_hash(*[F.col(c) for c in received])))
    rows = docs.select("*", F.struct(*keep).alias("_kept"), now.alias("_now"))
    manifest = build_manifest(rows, row_hash(*[F.col(c) for c in columns]), group, order, keep=("_kept", "_now"))
    claims = manifest.leaves.select("number", "tree", "at", "size", "leaf", F.coalesce("kept._now", "leaf").alias("claimed"),
                                    F.col("kept._kept").alias("kept"))
    return prove_rows(manifest, claims)
