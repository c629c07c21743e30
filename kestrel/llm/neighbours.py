"""Approximate nearest neighbours by cosine, over a hierarchical k-means tree.

The tree is fitted on a bounded sample, but every vector is filed under one of its
leaves.  A query goes through the tree best-bin-first: a priority queue holds the
branches seen so far, nearest centre first, and yields leaves in order of promise.  How
many leaves a query visits is calibrated: for some queries the true neighbours are
found by comparing with everything, and visits widen until enough of them are reached.
A query whose leaves hold too few vectors for a whole answer visits more.

Equal vectors are filed once, with the few smallest ids that any answer can hold, so
a vector that fills a third of the table costs no more than another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import KEY, read_table, written
from kestrel.session import ship_library

#: Vectors in one block of a leaf, and queries compared with it at once.
BLOCK, PACK = 2048, 512


@dataclass
class Tree:
    """Node 0 is the root.  ``centres``: unit vectors; ``children``: empty for a leaf."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, most promising first: always the branch with the nearest centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if branches := self.children[node]:
                for distance, child in zip(-(self.centres[branches] @ query), branches, strict=True):
                    heapq.heappush(queue, (float(distance), child))
            else:
                yield node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: down the nearest centres."""
        at = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            branches = self.children[node]
            if not branches or not len(rows):
                at[rows] = node
                continue
            nearest = np.argmax(vectors[rows] @ self.centres[branches].T, axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(branches)]
        return at


def fit_tree(sample: np.ndarray, leaf_size: int = 64, branches: int = 8, turns: int = 8, seed: int = 7) -> Tree:
    """Split ``sample`` by spherical k-means until leaves hold ``leaf_size`` vectors at most."""
    rng = np.random.default_rng(seed)
    centres, children = [np.zeros(sample.shape[1])], [[]]
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_size:
            continue
        points = sample[rows]
        heads = points[rng.choice(len(rows), min(branches, len(rows)), replace=False)]
        for _ in range(turns):
            nearest = np.argmax(points @ heads.T, axis=1)
            sums = np.stack([points[nearest == i].sum(axis=0) for i in range(len(heads))])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            heads = np.where(norms > 0, sums / np.maximum(norms, 1e-300), heads)
        nearest = np.argmax(points @ heads.T, axis=1)
        groups = [rows[nearest == i] for i in range(len(heads))]
        if max(map(len, groups)) == len(rows):
            continue
        for head, group in zip(heads, groups, strict=True):
            if len(group):
                children[node].append(len(centres))
                waiting.append((len(centres), group))
                centres.append(head)
                children.append([])
    return Tree(np.array(centres), children)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(table: DataFrame, row_id: str, vector: str) -> DataFrame:
    """(id, vector) rows that take part: no null, zero or non-finite vectors and ids, each once."""
    v = F.col("vector")
    return (table.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull()
                   & F.coalesce(~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
                   & F.exists(v, lambda x: x != 0)))


def _best(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` highest scores of each ``key``, ties to the smaller id; ranked from 1."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(table: DataFrame, queries: Column, row_id: str = "vec_id", vector: str = "embedding",
                       count: int = 5, sample_rows: int = 20_000, leaf_rows: int = 1024, calibration: int = 100,
                       recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest rows of each query by cosine.

    ``queries``: a condition on the column ``id`` that picks the query rows; all rows but
    the query's own are candidates.  The tree is fitted on up to ``sample_rows`` vectors, with
    leaves for about ``leaf_rows`` rows of the table, or for 64 of the sample if that is more;
    visits are calibrated on up to ``calibration`` queries; both samples come to the
    driver.  Vectors that are null or zero, or hold a null or a value that is not finite,
    take no part, nor do rows without an id.  A repeated row counts once.  All vectors
    must have one length.
    """
    spark = table.sparkSession
    ship_library(spark)
    answer = "query_id long, rank int, vec_id long, score double"
    rows = usable_vectors(table, row_id, vector).withColumns({k: F.xxhash64(F.lit(i), "vector") for i, k in enumerate(KEY)})
    smallest = Window.partitionBy(*KEY).orderBy("id")
    distinct = written(rows.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= count + 1)
                       .groupBy(*KEY).agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids"))
                       .select("vector", "ids"), "vectors")
    size = distinct.count()
    if not size:
        return spark.createDataFrame([], answer)
    # Packed, and in the order of the table, so that every run fits the same tree.
    vectors = distinct.select("vector")
    sampled = vectors.sample(min(1.0, 1.2 * sample_rows / size), seed=7).toArrow().slice(0, sample_rows)
    if not sampled.num_rows:
        sampled = vectors.limit(sample_rows).toArrow()
    column = sampled.column("vector").combine_chunks()
    dimensions = len(column[0])
    tree = fit_tree(_unit(_matrix(column, dimensions)), min(max(64, leaf_rows * len(column) // size), leaf_rows))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = shared.value.file(_unit(_matrix(b.column("vector"), dimensions)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], names=[*b.schema.names, "leaf"])

    filed = written(distinct.mapInArrow(file, "vector array<double>, ids array<long>, leaf long"), "filed")
    held = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = written(filed.join(F.broadcast(held), "leaf")
                     .groupBy("leaf", F.pmod(F.xxhash64("ids"), "blocks").alias("block"))
                     .agg(F.collect_list(F.struct("vector", "ids")).alias("members")), "blocks")

    asked = written(rows.where(queries).dropDuplicates(["id", *KEY]), "queries")
    distinct_queries = written(asked.groupBy(*KEY).agg(F.first("vector").alias("vector"), F.min("id").alias("key")), "query-vectors")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pack in zip(batch.column("members"), batch.column("pack"), strict=True):
                members, asking = block.values, pack.values
                ids = members.field("ids").to_pylist()
                first = np.array([x[0] for x in ids])
                scores = _unit(_matrix(asking.field("vector"), dimensions)) @ _unit(_matrix(members.field("vector"), dimensions)).T
                keep = min(scores.shape[1], count + 1)
                cut = np.partition(scores, -keep, axis=1)[:, -keep]
                line, near = np.nonzero(scores >= cut[:, None])
                order = np.lexsort((first[near], -scores[line, near], line))
                line, near = line[order], near[order]
                best = np.arange(len(line)) - np.searchsorted(line, line) < keep
                line, near = line[best], near[best]
                keys = asking.field("key").to_numpy(zero_copy_only=False)[line]
                held = [ids[n] for n in near]
                sizes = [len(x) for x in held]
                found = (np.repeat(keys, sizes), [i for x in held for i in x], np.repeat(scores[line, near], sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    names=["key", "id", "score"])

    scored = "key long, id long, score double"
    trial = distinct_queries.select("vector", "key").orderBy(F.xxhash64("key")).limit(calibration)
    everything = blocks.select("leaf", "members").join(F.broadcast(
        trial.agg(F.collect_list(F.struct("vector", "key")).alias("pack"))), how="cross").where(F.size("pack") > 0)
    truth = _best(everything.mapInArrow(compare, scored).where("id <> key"), "key", count)
    leaf_of = filed.select("leaf", F.explode("ids").alias("id"))
    needed = truth.select("key", "id").join(leaf_of, "id").join(trial, "key").select("key", "vector", "leaf").collect()
    ranks, order = [], {}
    for r in needed:
        if r["key"] not in order:
            order[r["key"]] = {leaf: i for i, leaf in enumerate(tree.leaves(_unit(np.array([r["vector"]]))[0]), 1)}
        ranks.append(order[r["key"]][r["leaf"]])
    visits = int(np.quantile(ranks, recall, method="higher")) if ranks else 1

    # One number for each leaf, as many as the tree has.
    sizes = {r["leaf"]: r["ids"] for r in filed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("ids")).collect()}

    def enough(leaves: Iterator[int]) -> list[int]:
        """The calibrated number of leaves, and more until they hold ``count`` ids beside the query's own."""
        taken, held = [], 0
        for leaf in leaves:
            taken.append(leaf)
            held += sizes.get(leaf, 0)
            if len(taken) >= visits and held > count:
                break
        return taken

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (x.slice(i, PACK) for x in batches for i in range(0, x.num_rows, PACK)):
            leaves = [enough(shared.value.leaves(q)) for q in _unit(_matrix(b.column("vector"), dimensions))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaves, pa.list_(pa.int64()))], names=[*b.schema.names, "leaves"])

    visiting = written(distinct_queries.select("vector", "key").mapInArrow(visit, "vector array<double>, key long, leaves array<long>")
                       .select("vector", "key", F.explode("leaves").alias("leaf")), "visits")
    packs = visiting.groupBy("leaf").agg(F.ceil(F.count("*") / PACK).alias("packs"))
    packed = visiting.join(F.broadcast(packs), "leaf").groupBy("leaf", F.pmod(F.xxhash64("key"), "packs").alias("nr")) \
        .agg(F.collect_list(F.struct("vector", "key")).alias("pack"))
    found = _best(blocks.join(packed, "leaf").select("members", "pack").mapInArrow(compare, scored), "key", 2 * count + 2)
    # Every id that asked with this vector leaves itself out.
    each = asked.select("id", *KEY).join(distinct_queries.select("key", *KEY), [*KEY]).select(F.col("id").alias("query_id"), "key")
    answers = each.join(found.drop("rank"), "key").where("id <> query_id")
    return _best(answers, "query_id", count).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("id") % 50 == 0)
