"""Hard negatives for contrastive training, over a tree of split points.

A hard negative of an anchor and one of its positives has another label but scores nearly
as high as the positive; the scores have to lie in a window.  The search is exact.

Scores are inner products.  Every vector gets one more component that brings it to the
length of the longest, so a score says how far a vector is from the anchor, and a window of
scores is a ring around it.  A node of the tree has some split points, and each vector goes
below the nearest.  For each split point the node also stores how near and how far the
vectors below each of its siblings are.  By the triangle inequality a ring that misses one
of these distance ranges misses the whole branch.

A search has two turns.  In the first it looks into the few leaves that lie nearest to the
upper end of the window.  The last of the best rows found there is the new lower end, which
makes the ring thin; in the second turn it compares every leaf that the thin ring may touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import written
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.session import ship_library

#: Vectors in one block of a leaf, and searches compared with it at once.
BLOCK, PACK = 2048, 512
#: Leaves of the first turn.
FIRST = 3


@dataclass
class SplitTree:
    """Node 0 is the root.  ``children[node]``: the nodes below its split points, in order;
    none for a leaf.  ``nearest`` and ``farthest``: distance ranges of a node, from split point
    i (row) to the vectors below split point j (column).  ``points`` have the extra component."""

    points: list[np.ndarray]
    children: list[list[int]]
    length: float = 0.0
    nearest: dict[int, np.ndarray] | None = None
    farthest: dict[int, np.ndarray] | None = None

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the component that brings them to the common length."""
        rest = np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def paths(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray | None]]:
        """(node, rows, their distances to the split points, the branch each takes) down to
        the leaves, which have neither distances nor branches."""
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                yield node, rows, None, None
                continue
            away = distances(vectors[rows], self.points[node])
            branch = np.argmin(away, axis=1)
            yield node, rows, away, branch
            waiting += [(child, rows[branch == i]) for i, child in enumerate(self.children[node]) if (branch == i).any()]

    def leaves(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, leaf, gap) for each leaf that may hold vectors between ``inner`` and
        ``outer`` from the anchor; ``gap``: how far its split point is from the inner edge."""
        found, waiting = [], [(0, np.arange(len(anchors)), np.zeros(len(anchors)))]
        slack = 1e-6 * (self.length + 1)
        while waiting:
            node, rows, gap = waiting.pop()
            if not self.children[node]:
                found.append((rows, np.full(len(rows), node), gap))
                continue
            away = distances(anchors[rows], self.points[node])
            low = np.maximum(away - outer[rows, None], inner[rows, None] - away) - slack
            high = away + outer[rows, None] + slack
            meets = ((self.farthest[node] >= low[:, :, None]) & (self.nearest[node] <= high[:, :, None])).all(axis=1)
            waiting += [(child, rows[own], np.abs(away[own, i] - inner[rows[own]]))
                        for i, child in enumerate(self.children[node]) if (own := meets[:, i]).any()]
        return tuple(np.concatenate(x) if found else np.zeros(0, int) for x in (zip(*found) if found else ((), (), ())))


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    square = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(square, 0))


def fit_splits(sample: np.ndarray, length: float, leaf_size: int, branches: int = 8, seed: int = 7) -> SplitTree:
    """Split ``sample`` until leaves hold ``leaf_size`` vectors at most; split points lie far apart."""
    tree, rng = SplitTree([np.zeros((0, 0))], [[]], length), np.random.default_rng(seed)
    lifted = tree.lifted(sample)
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_size:
            continue
        chosen = [int(rng.choice(rows))]
        away = distances(lifted[rows], lifted[chosen])[:, 0]
        while len(chosen) < branches and away.max() > 1e-6 * (length + 1):
            chosen.append(int(rows[np.argmax(away)]))
            away = np.minimum(away, distances(lifted[rows], lifted[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            continue
        branch = np.argmin(distances(lifted[rows], lifted[chosen]), axis=1)
        tree.points[node] = lifted[chosen]
        for i in range(len(chosen)):
            tree.children[node].append(len(tree.children))
            waiting.append((len(tree.children), rows[branch == i]))
            tree.children.append([])
            tree.points.append(np.zeros((0, 0)))
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest scores of each search, ties to the smaller id; ranked from 1."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _compare(count: int, same_label: bool):
    """An Arrow function: for each (members, pack) the best rows of each search of the pack."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pack in zip(batch.column("members"), batch.column("pack"), strict=True):
                members, asking = block.values, pack.values
                ids, labels = members.field("id").to_numpy(), members.field("label").to_numpy()
                # Inner products of integers below 2 ** 53 are exact in double precision.
                scores = _matrix(asking.field("vector")) @ _matrix(members.field("vector")).T
                low, high, label, own = (asking.field(c).to_numpy()[:, None] for c in ("low", "high", "label", "anchor"))
                fits = ((labels == label) == same_label) & (ids != own) & (scores >= low) & (scores <= high)
                found: list[tuple[np.ndarray, np.ndarray]] = []
                for i in np.flatnonzero(fits.any(axis=1)):
                    near = np.flatnonzero(fits[i])
                    if len(near) > count:
                        line = scores[i, near]
                        near = near[line >= np.partition(line, -count)[-count]]
                    near = near[np.lexsort((ids[near], -scores[i, near]))][:count]
                    found.append((np.full(len(near), i), near))
                if found:
                    search, near = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [*[asking.field(c).take(pa.array(search)) for c in ("anchor", "positive")], pa.array(ids[near]), pa.array(scores[search, near].astype(np.int64))],
                        names=["anchor", "positive", "id", "score"])

    return compare


SEARCH = "anchor bigint, positive bigint, label bigint, vector array<bigint>, low double, high double"


class VectorIndex:
    """The vectors of a table (id, label, vector) filed under the leaves of a split tree."""

    def __init__(self, rows: DataFrame, sample_rows: int):
        spark = rows.sparkSession
        size, square = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
        sample = rows.select("vector").sample(min(1.0, 1.2 * sample_rows / size), seed=7).limit(sample_rows).collect() \
            or rows.select("vector").limit(sample_rows).collect()
        tree = fit_splits(np.array([r[0] for r in sample], float), square**0.5, max(64, BLOCK // 2 * len(sample) // size))
        filing = spark.sparkContext.broadcast(tree)

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = np.zeros(batch.num_rows, np.int64)
                for node, own, away, _ in filing.value.paths(filing.value.lifted(_matrix(batch.column("vector")))):
                    if away is None:
                        leaf[own] = node
                yield batch.append_column("leaf", pa.array(leaf))

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(node, i, j, float(x.min()), float(x.max()))
                         for node, _, away, branch in filing.value.paths(filing.value.lifted(_matrix(batch.column("vector")))) if away is not None
                         for j in np.unique(branch).tolist() for i, x in enumerate(away[branch == j].T)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["node", "i", "j", "nearest", "farthest"])

        filed = written(rows.mapInArrow(file, "id bigint, label bigint, vector array<bigint>, leaf bigint"), "filed")
        # As many rows as the tree has pairs of siblings; a branch without vectors has none and is never met.
        known = rows.mapInArrow(ranges, "node bigint, i bigint, j bigint, nearest double, farthest double") \
            .groupBy("node", "i", "j").agg(F.min("nearest"), F.max("farthest")).collect()
        tree.nearest = {n: np.full((len(c), len(c)), np.inf) for n, c in enumerate(tree.children) if c}
        tree.farthest = {n: -x for n, x in tree.nearest.items()}
        for node, i, j, nearest, farthest in known:
            tree.nearest[node][i, j], tree.farthest[node][i, j] = nearest, farthest
        self.tree = spark.sparkContext.broadcast(tree)
        held = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        self.blocks = written(filed.join(broadcast_if_small(held), "leaf")
                              .groupBy("leaf", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
                              .agg(F.collect_list(F.struct("id", "label", "vector")).alias("members")), "blocks")

    def _visit(self, searches: DataFrame, count: int, same_label: bool, first: bool) -> DataFrame:
        tree = self.tree

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(i, PACK) for b in batches for i in range(0, b.num_rows, PACK)):
                anchors = _matrix(batch.column("vector"))
                square = (anchors**2).sum(axis=1) + tree.value.length**2
                inner, outer = (np.sqrt(np.maximum(square - 2 * np.clip(batch.column(c).to_numpy(), -square, square / 2), 0)) for c in ("high", "low"))
                # The anchor itself lies flat, without the extra component.
                search, leaf, gap = tree.value.leaves(np.column_stack([anchors, np.zeros(len(anchors))]), inner, outer)
                order = np.lexsort((leaf, gap, search))
                search, leaf = search[order], leaf[order]
                turn = np.arange(len(search)) - np.searchsorted(search, search)
                if first:
                    search, leaf = search[turn < FIRST], leaf[turn < FIRST]
                yield batch.take(pa.array(search, pa.int64())).append_column("leaf", pa.array(leaf, pa.int64()))

        visiting = written(searches.mapInArrow(visits, f"{SEARCH}, leaf bigint"), "visits")
        packs = visiting.groupBy("leaf").agg(F.ceil(F.count("*") / PACK).alias("packs"))
        packed = visiting.join(broadcast_if_small(packs), "leaf") \
            .groupBy("leaf", F.pmod(F.xxhash64("anchor", "positive"), "packs").alias("pack")) \
            .agg(F.collect_list(F.struct("anchor", "positive", "label", "vector", "low", "high")).alias("searches"))
        found = self.blocks.join(packed, "leaf").select("members", F.col("searches").alias("pack")) \
            .mapInArrow(_compare(count, same_label), "anchor bigint, positive bigint, id bigint, score bigint")
        return written(_best(found, count), "found")

    def search(self, searches: DataFrame, count: int, same_label: bool) -> DataFrame:
        """(anchor, positive, rank, id, score): the ``count`` best rows of each search whose score is in its window."""
        near = self._visit(searches, count, same_label, first=True)
        full = near.where(F.col("rank") == count).select("anchor", F.col("positive").alias("of"), F.col("score").alias("reached"))
        thin = searches.join(full, (searches["anchor"] == full["anchor"]) & searches["positive"].eqNullSafe(full["of"]), "left") \
            .select(searches["anchor"], "positive", "label", "vector", F.greatest("low", F.col("reached").cast("double")).alias("low"), "high")
        return self._visit(thin, count, same_label, first=False)


def mine_hard_negatives(table: DataFrame, anchors: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
                        sample_rows: int = 20_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors``: a condition on the column ``id`` that picks the anchors.  An anchor's
    positives are the ``positives`` best rows of its label.  For each of them come the
    ``negatives`` best rows of other labels whose score is ``window`` per cent of the
    positive's score, both ends included.  Scores are inner products of the vectors with
    components rounded down to 1 / ``scale``, in units of ``scale`` squared; ties go to the
    smaller id.

    Rows take no part if their id, label or vector is null or a component is null or not
    finite.  Of rows that share an id, the one with the greatest label and vector counts.
    All vectors must have one length, and scores must stay below 2 ** 53.  The tree is
    fitted on up to ``sample_rows`` vectors, which come to the driver; every row is filed.
    """
    spark = table.sparkSession
    ship_library(spark)
    v = F.col("vector")
    rows = written(table.select(F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
                   .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0)
                          & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
                   .select("id", "label", F.transform(v, lambda x: F.floor(x * scale).cast("bigint")).alias("vector"))
                   .groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    answer = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if rows.isEmpty():
        return spark.createDataFrame([], answer)
    index = VectorIndex(rows, sample_rows)
    asked = rows.where(anchors).select(F.col("id").alias("anchor"), "label", "vector")
    everything = F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    near = index.search(asked.select("anchor", F.lit(None).cast("bigint").alias("positive"), "label", "vector", *everything), positives, same_label=True)
    pairs = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    low, high = window
    searches = written(pairs.join(asked, "anchor").select(
        "anchor", "positive", "label", "vector", F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * high / 100).cast("double").alias("high")).where("low <= high"), "searches")
    return index.search(searches, negatives, same_label=False).join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
