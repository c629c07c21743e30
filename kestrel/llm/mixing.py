"""Mix sources to target weights, in blocks of fixed length.

The words of a source form one stream, cut into blocks of equal length.  The mix
takes a number of words from each source, in whole blocks but for the last one:

* targets: the sources share the words of the mix by weight, none more than
  ``most_repeats`` times its own size; what that cuts off is shared out again;
* every block that a source owes is a slot, thrown into a random output shard.
  So the counts of a source over the shards are one multinomial draw whose total
  is exactly the target;
* a slot's number is mapped to a block by a pseudorandom permutation of the
  source's block numbers, and the blocks are joined by number.

All draws are hashes of row contents, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import KEY, WORD, let, read_table, with_key, written
from kestrel.operators.broadcast import broadcast_if_small

#: Longest walk until a permuted number is in range; more is as good as impossible
#: (under n ** -16 for n numbers), and no walk over fewer than 1,000 numbers needs more.
WALK = 32
SLOTS_PER_ROW = 4096
ROWS_PER_BUCKET = 5_000


@dataclass(frozen=True)
class Mixture:
    """``rows``: each input row with ``row``, size, source_size and target.
    ``pieces``: what the mix takes: row, shard, place (of the block in the
    shard), offset (in the block), pass, first_word and n_words."""

    rows: DataFrame
    pieces: DataFrame


def share_by_weight(sources: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to (source_size, weight) rows, one for each source.

    All targets are ``level * weight`` or, if less, ``most_repeats * source_size``.
    The level is found from the sources sorted by the level at which each is full;
    there are as many rows as sources, so one task sorts them.
    """
    full = F.col("source_size") * F.lit(float(most_repeats))
    by_level = Window.orderBy(full / F.col("weight"), "weight", "key")
    everyone = Window.partitionBy()
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * F.lit(float(total_share)) - before) / weight_left
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(everyone))
            .withColumn("target", F.least(full, F.col("level") * F.col("weight"))).drop("level"))


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """Map ``number`` of 0 .. count - 1 to another, one to one, in an order that ``key`` picks.

    Three Feistel rounds permute a rectangle of at least ``count`` cells; a number
    that falls outside the range is permuted again until it is inside.
    """
    width = F.greatest(F.ceil(F.sqrt(count)), F.lit(1)).cast("long")
    height = F.greatest(F.ceil(count / width), F.lit(1)).cast("long")

    def mixed(a: Column, b: Column, size: Column, turn: int) -> Column:
        return F.pmod(a + F.pmod(F.xxhash64(b, F.lit(turn), *key), size), size)

    def step(x: Column) -> Column:
        return let(F.struct((x % width).alias("a"), F.floor(x / width).cast("long").alias("b")), lambda s: let(
            mixed(s["a"], s["b"], width, 1), lambda a: let(
                mixed(s["b"], a, height, 2), lambda b: mixed(a, b, width, 3) + width * b)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), step(number),
                       lambda x, _: F.when(x < count, x).otherwise(step(x)))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1),
                total_share: float = 1.5, most_repeats: float = 2, block_words: int = 256, shard_blocks: int = 1024,
                keep: Sequence[str] = ("doc_id",)) -> Mixture:
    """Mix the rows of ``docs`` to ``total_share`` times all their words.

    Sources sorted by code point, null last, take ``weights`` in turn, over and over.
    Each gives its target, rounded to a word.  No row gives more than ``most_repeats``
    times its words; that must be a whole number.  The words of an incomplete last
    block come last.  Rows without words are in ``rows`` and have no pieces.  Other
    columns than those named are ignored.
    """
    body, words = F.coalesce(F.col(text), F.lit("")), F.col("size")
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    same = [F.xxhash64(F.lit(i), *[F.col(c) for c in keep], F.col(source), F.col(text)) for i in (1, 2)]
    sized = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), key.alias("key"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
        same[0].alias("order_a"), same[1].alias("order_b")), "mix-sizes")
    buckets = max(1, sized.count() // ROWS_PER_BUCKET)
    sized = sized.withColumn("bucket", F.pmod("order_a", F.lit(buckets)))

    in_bucket = written(sized.groupBy("key", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    turn = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = written(share_by_weight(
        in_bucket.groupBy("key").agg(F.sum("words").alias("source_size")).withColumn("weight", weight),
        total_share, most_repeats), "mix-sources")

    # Where each row's words start in the stream of its source.
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_bucket.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("key", "bucket").orderBy("order_a", "order_b").rowsBetween(Window.unboundedPreceding, 0)
    streamed = (sized.where(words > 0).withColumn("until", F.sum("size").over(within))
                .join(offsets, ["key", "bucket"])
                .withColumn("start", F.col("before") + F.col("until") - words))

    def piece(block: Column) -> Column:
        begin = block * block_words
        first = F.greatest(F.col("start"), begin)
        return F.struct(block.alias("block"), (first - begin).alias("from"), (first - F.col("start")).alias("first_word"),
                        (F.least(F.col("start") + words, begin + block_words) - first).alias("length"))

    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + words - 1) / block_words))
    pieces = F.transform(blocks, piece)
    pieces = streamed.select("row", "key", F.explode(pieces).alias("piece")).select("row", "key", "piece.*")

    # One slot for each block that a source gives, with as many of its words as are still owed.
    size, owed = F.col("source_size"), F.round("target").cast("long")
    n_blocks, whole = F.ceil(size / block_words), F.floor(size / block_words)
    passes = F.sequence(F.lit(0), F.lit(int(most_repeats) - 1))
    slots = (sources.where("source_size > 0")
             .withColumn("pass", F.explode(passes))
             .withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n_blocks - 1) / SLOTS_PER_ROW))))
             .repartition("key", "pass", "stretch")
             .withColumn("slot", F.explode(F.sequence(
                 F.col("stretch") * SLOTS_PER_ROW, F.least((F.col("stretch") + 1) * SLOTS_PER_ROW, n_blocks) - 1)))
             .withColumn("take", F.least(F.lit(block_words), owed - F.col("pass") * size - F.col("slot") * block_words))
             .where("take > 0")
             .select("key", "pass", "slot", "take", F.when(
                 F.col("slot") < whole, permuted(F.col("slot"), whole, F.col("key"), F.col("pass")))
                 .otherwise(F.col("slot")).alias("block")))
    total = sources.agg(F.sum(owed)).first()[0] or 0
    shards = max(1, -(-total // (block_words * shard_blocks)))
    taken = F.least(F.col("length"), F.col("take") - F.col("from"))
    drawn = F.xxhash64("key", "pass", "slot")
    return Mixture(
        rows=sized.join(broadcast_if_small(sources), "key")
        .select("row", "kept.*", "size", "source_size", "target"),
        # There is a slot for every block of the mix, so neither side may be broadcast.
        pieces=slots.hint("merge").join(pieces, ["key", "block"]).where(taken > 0).select(
            "row", F.pmod(drawn, F.lit(shards)).alias("shard"), drawn.alias("place"), F.col("from").alias("offset"), "pass", "first_word",
            taken.alias("n_words")))


def mixture_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside the sizes and targets."""
    mixture = mix_sources(read_table(spark, base_dir, "documents"))
    taken = mixture.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return mixture.rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", block_words: int = 2048, **options) -> DataFrame:
    """The rows of ``docs`` as the mix holds them: one for each piece, with its words as
    the text.  A row that is taken twice comes twice; a piece ends where its block ends.

    Rows are in order of shard, block and position in the block, over the partitions and
    within each, and no block is split between partitions.
    """
    keyed = with_key(docs)
    mixture = mix_sources(keyed, text=text, block_words=block_words, keep=KEY, **options)
    taken = mixture.pieces.groupBy("row").agg(
        F.collect_list(F.struct("shard", "place", "offset", "first_word", "n_words")).alias("_pieces")) \
        .join(mixture.rows.select("row", *KEY, "size"), "row").select(*KEY, "_pieces", F.col("size").alias("_size"))
    words = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    whole = F.col(f"`{text}`")

    def cut(piece: Column, w: Column) -> Column:
        some = F.array_join(F.slice(w, (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")), "")
        return F.struct(piece["shard"].alias("shard"), piece["place"].alias("place"), piece["offset"].alias("offset"),
                        F.when(piece["n_words"] == F.col("_size"), whole).otherwise(some).alias("text"))

    # A text is split into words once, however many pieces it has.  Equal rows have equal
    # keys: one text serves the pieces of all of them.
    pieces = let(words, lambda w: F.transform("_pieces", lambda piece: cut(piece, w)))
    return (taken.join(keyed.dropDuplicates(KEY), list(KEY))
            .withColumn("_piece", F.explode(pieces)).withColumn(text, F.col("_piece.text"))
            .repartitionByRange("_piece.shard", "_piece.place")
            .sortWithinPartitions("_piece.shard", "_piece.place", "_piece.offset")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
