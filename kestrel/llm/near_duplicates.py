"""Near duplicates by weighted MinHash with darts.

Every element of a text (a run of five words) owns a strip as wide as its weight, on
which hashed darts lie at random distances.  Each dart names one coordinate of the
signature, and the nearest dart takes it.  Two texts agree in a coordinate with the
probability of their weighted Jaccard similarity, and a signature costs as much as it
has darts, not elements times coordinates.

Coordinates are cut into bands; texts with an equal band are compared by their real
element sets, and texts that are similar enough are linked.  Classes are the connected
components of the links.

No bucket is expanded into all its pairs.  Its members are compared with one of them
first, the one that meets most others, which settles groups of near copies; then only
members outside the class of that one are compared with the rest.  So every pair of different classes that shares
a band has been compared, whatever the size of the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.tables import KEY, read_table, with_key, words_of, written
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.session import ship_library

RUN = 5
BANDS, ROWS = 32, 6
TEXTS = 400


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """Hash 64-bit integers (the finishing steps of SplitMix64)."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(words: np.ndarray, run: int = RUN) -> np.ndarray:
    """Hash of each run of ``run`` word hashes; of all words if there are fewer."""
    run = min(run, len(words))
    total = np.zeros(len(words) - run + 1 if run else 0, np.uint64)
    for i in range(run):
        total = _mixed(total ^ words[i:len(words) - run + 1 + i], i + 1)
    return total


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int,
                    size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures (owners x size) of weighted sets.

    ``elements`` with ``weights`` belong to the sets numbered ``owner``, each with one
    element at least.  A strip wider than 1 is several of width 1 and a rest.
    """
    result = np.zeros((owners, size), np.uint64)
    strips = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), strips)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(strips) - strips, strips)
    strip = _mixed(elements[which] ^ _mixed(turn.astype(np.uint64), 7), 8)
    width, owner = np.minimum(weights[which] - turn, 1.0), owner[which]
    total = np.bincount(owner, width, owners)
    # So many darts that nearly every coordinate gets one; sets with a gap throw further.
    reach = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    todo = np.arange(owners)
    while len(todo):
        mine = np.isin(owner, todo) if len(todo) < owners else slice(None)
        at, limit, left, own = strip[mine], reach[owner[mine]], width[mine], owner[mine]
        distance, cells, ranks, darts = np.zeros(len(at)), [], [], []
        while len(at):
            at = _mixed(at, 9)
            distance = distance - np.log(((at >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
            near = distance <= limit
            at, distance, limit, left, own = at[near], distance[near], limit[near], left[near], own[near]
            hit = (_mixed(at, 10) >> np.uint64(11)).astype(np.float64) / 2**53 < left
            dart = _mixed(at[hit], 11)
            cells.append(own[hit] * size + (dart % np.uint64(size)).astype(np.int64))
            ranks.append(distance[hit])
            darts.append(dart)
        cells, ranks, darts = map(np.concatenate, (cells, ranks, darts))
        nearest = np.full(owners * size, np.inf)
        np.minimum.at(nearest, cells, ranks)
        first = ranks == nearest[cells]
        result.reshape(-1)[cells[first]] = darts[first]
        full = np.isfinite(nearest.reshape(owners, size)).all(axis=1)
        todo = todo[~full[todo]]
        reach[todo] *= 2
    return result


def _sketches(definition: str, weighted: bool):
    """An Arrow function: adds the element set and the band hashes of ``words``."""
    names = [x.split()[0] for x in definition.split(", ")]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            words = batch.column(batch.num_columns - 1)
            ends = words.offsets.to_numpy()
            flat = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
            found = [np.unique(word_runs(flat[i:j]), return_counts=True) for i, j in zip(ends[:-1], ends[1:], strict=True)]
            sizes = np.array([len(e) for e, _ in found])
            filled = np.flatnonzero(sizes)
            bands = np.zeros((0, BANDS), np.uint64)
            elements = np.concatenate([e for e, _ in found])
            if len(filled):
                counts = np.concatenate([c for _, c in found]).astype(float)
                signature = dart_signatures(elements, counts if weighted else np.ones(len(elements)),
                                            np.repeat(np.arange(len(filled)), sizes[filled]), len(filled))
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
                for i in range(ROWS):
                    bands = _mixed(bands ^ signature[:, i::ROWS], 12 + i)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1],
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                         pa.array((elements >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]), pa.int32()),
                                         pa.array(bands.reshape(-1).view(np.int64)))], names=names)

    return sketch


def _are_similar(left: str, right: str, least: float) -> Column:
    """Whether two element sets have a Jaccard similarity of ``least`` or more."""
    # A set cannot be similar to a much larger one.
    sizes = F.size(left), F.size(right)
    common = F.size(F.array_intersect(left, right))
    return (F.least(*sizes) >= least * F.greatest(*sizes)) & (common >= least * (sizes[0] + sizes[1] - common))


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of texts that are similar."""
    first = sets.select(F.col("text").alias("a"), F.col("elements").alias("left"))
    second = sets.select(F.col("text").alias("b"), F.col("elements").alias("right"))
    return pairs.join(first, "a").join(second, "b").where(_are_similar("left", "right", least)).select("a", "b")


def find_near_duplicates(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
                         order: str = "doc_id", least: float = 0.8, weighted: bool = False) -> DataFrame:
    """Return ``keep`` of every row with group_id, group_size and is_first.

    Rows whose texts have the same words are in one group, and so are texts linked by a
    similarity of ``least`` or more, directly or over others.  ``group_id`` is the
    smallest value of ``order`` in the group; ``is_first`` marks the one row that stands
    for it.  Similarity is that of the sets of five-word runs; a text of fewer words is
    one run.  ``weighted`` lets repeated runs count as often as they occur when
    candidates are searched.  Null texts are empty, and texts without words are copies
    of each other.  Null values of ``order`` come last.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = "row bigint, text binary, elements array<int>, bands array<bigint>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"),
                       F.col(order).alias("place"), words_of(F.col(text)).alias("words"))
    fields = rows.select("row", "kept", "place").schema
    schema = definition.replace("row bigint, ", "row bigint, kept " + fields["kept"].dataType.simpleString()
                                + ", place " + fields["place"].dataType.simpleString() + ", ")
    sketched = written(rows.select(
        "row", "kept", "place", F.unhex(F.md5(F.array_join("words", " "))).alias("text"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
        .mapInArrow(_sketches("row x, kept x, place x, text x, elements x, bands x", weighted), schema), "sketches")

    texts = written(sketched.groupBy("text").agg(F.min("row").alias("row")), "texts")
    banded = sketched.select("text", F.explode("bands").alias("band"))
    shared = written(banded.groupBy("band").agg(F.min("text").alias("first"), F.max("text").alias("last"))
                     .where("first <> last").select("band"), "shared-bands")
    shares = written(banded.join(broadcast_if_small(shared), "band").distinct(), "band-texts")
    # The text that shares most bands with others is the likeliest source of their copies.
    sizes = shares.groupBy("band").agg(F.count("*").alias("size"))
    central = written(shares.join(sizes, "band").groupBy("text").agg(F.sum("size").alias("met")), "met")
    heads = shares.join(central, "text").groupBy("band").agg(F.max(F.struct("met", "text"))["text"].alias("first"))
    buckets = written(shares.join(heads, "band"), "buckets")
    # Element sets of the texts in buckets, one row for each text.
    wanted = written(buckets.select("text").distinct().join(texts, "text").select("row"), "bucket-texts")
    sets = written(sketched.select("row", "text", "elements", "bands").join(broadcast_if_small(wanted), "row").drop("row"), "sets")

    links = written(_similar(buckets.where("text <> first").select(F.col("text").alias("a"), F.col("first").alias("b"))
                             .distinct(), sets, least), "similar")
    roots = written(components(links), "roots")

    def rooted(column: str, name: str) -> DataFrame:
        return roots.select(F.col("node").alias(column), F.col("root").alias(name))

    members = written(buckets.join(rooted("text", "root"), "text", "left").join(rooted("first", "first_root"), "first", "left")
                      .select("band", "text", "first", F.coalesce("root", "text").alias("root"),
                              F.coalesce("first_root", "first").alias("first_root")), "members")
    # Texts that share a passage meet in a bucket too, and most are not similar.  They are
    # compared inside the join, cheapest question first, so only real links leave it.
    step = F.floor(F.log(F.size("elements")) / -math.log(least)).cast("int")
    open_bands = written(members.where("root <> first_root").select("band").distinct(), "open-bands")
    known = (members.join(broadcast_if_small(open_bands), "band")
             .join(sets.withColumn("step", step), "text"))
    outside = (known.where("root <> first_root").withColumn("step", F.explode(F.array(*[F.col("step") + i for i in (-1, 0, 1)])))
               .select("band", "step", *[F.col(c).alias(f"{c}_a") for c in ("text", "root", "elements", "bands")]))
    common = F.array_intersect("bands_a", "bands")
    more = written(outside.join(known, ["band", "step"])
                   .where((F.col("root_a") != F.col("root")) & (F.col("text") != F.col("first"))
                          & (F.array_min(common) == F.col("band"))
                          & _are_similar("elements_a", "elements", least))
                   .select(F.greatest("root_a", "root").alias("a"), F.least("root_a", "root").alias("b")).distinct(), "similar")
    if not more.isEmpty():
        # These links join whole classes, so only the classes' roots are grouped again.
        joined = written(components(more), "joined-roots")
        roots = written(roots.join(broadcast_if_small(joined.select(F.col("node").alias("root"), F.col("root").alias("low"))),
                                   "root", "left")
                        .select("node", F.coalesce("low", "root").alias("root")).unionByName(joined).distinct(), "roots")

    grouped = sketched.select("row", "kept", "place", "text").join(
        broadcast_if_small(roots.withColumnRenamed("node", "text")), "text", "left") \
        .withColumn("root", F.coalesce("root", "text"))
    heads = written(grouped.groupBy("root").agg(
        F.min(F.struct(F.col("place").isNull().alias("missing"), "place", "row")).alias("head"),
        F.count("*").alias("group_size")).where("group_size > 1"), "groups")
    alone = F.col("head").isNull()
    return grouped.join(broadcast_if_small(heads), "root", "left").select(
        "kept.*", F.when(alone, F.col("place")).otherwise(F.col("head.place")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("head.row") == F.col("row"))).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one row of each group of near duplicates."""
    keyed = with_key(docs)
    marks = (find_near_duplicates(keyed, keep=KEY, **options).where("group_size > 1")
             .groupBy(*KEY).agg(F.max("is_first").alias("_first"), F.count("*").alias("_copies")))
    marked = keyed.join(broadcast_if_small(written(marks, "repeats")), list(KEY), "left")
    several = F.col("_first") & (F.col("_copies") > 1)
    kept = marked.where(F.col("_first").isNull() | (F.col("_first") & (F.col("_copies") == 1)))
    return kept.unionByName(marked.where(several).dropDuplicates(KEY)).select(docs.columns)


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return find_near_duplicates(read_table(spark, base_dir, "documents"))
