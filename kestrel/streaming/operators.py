"""Streaming transformations: filters, word counts per interval, sliding and long
windows, running counts, trending tags and batch statistics.

Every function takes a DataFrame and works the same on a stream and on a
static table, which is how the tests compare a stream with its batch twin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import words


def filter_contains(lines: DataFrame, needle: str = "error", col: str = "value") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive)."""
    return lines.where(F.col(col).contains(needle))


def stream_filter(lines: DataFrame, needle: str = "error", col: str = "value") -> DataFrame:
    """Lines of a stream that contain ``needle``; append mode, no state."""
    return filter_contains(lines, needle, col)


def prefixed(messages: DataFrame, prefix: str, col: str = "value") -> DataFrame:
    """Each message value with ``prefix`` in front."""
    return messages.select(F.concat(F.lit(prefix), F.col(col)).alias("value"))


def tokens(posts: DataFrame, ts: str, col: str = "value") -> DataFrame:
    """``(ts, word)`` rows under the library's word rule."""
    return posts.select(F.col(ts).alias("ts"), F.explode(words(col)).alias("word"))


def windowed_counts(posts: DataFrame, ts: str, length: str, slide: str | None = None,
                    lateness: str | None = None, col: str = "value") -> DataFrame:
    """Word counts per window of ``ts``: tumbling when ``slide`` is None, else
    sliding.  Windows are half-open and aligned to the epoch.  ``lateness`` sets
    a watermark so state for closed windows is dropped."""
    t = tokens(posts, ts, col)
    if lateness:
        t = t.withWatermark("ts", lateness)
    win = F.window("ts", length, slide) if slide else F.window("ts", length)
    return (t.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


def running_counts(posts: DataFrame, col: str = "value") -> DataFrame:
    """Word counts since the stream started; the state never expires."""
    return (posts.select(F.explode(words(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def stream_running_count(posts: DataFrame, col: str = "value") -> DataFrame:
    """Word counts since the stream started (run in update mode with a checkpoint)."""
    return running_counts(posts, col)


#: Window starts are summed in blocks of so many window lengths.
LENGTHS_PER_BLOCK = 8


def combine_panes(pane_counts: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Long sliding windows from per-slide counts.

    A count of the slide-sized pane starting at ``p`` belongs to every window
    starting at ``p - length + slide, ..., p``: it joins the running count of its
    word at the first of these starts and leaves it after the last.  Between two
    such changes all windows have the same count, so the work before the rows are
    written out depends on the panes, not on their ``length / slide`` copies.
    Window starts are summed in blocks, which spreads a hot word over many groups.
    """
    if length_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    reach, block_s = length_s - slide_s, LENGTHS_PER_BLOCK * length_s
    t, start = F.unix_seconds("window_start"), F.col("block") * block_s
    copies = pane_counts.select("word", "n", t.alias("t"), F.explode(
        F.sequence(F.floor((t - reach) / block_s), F.floor(t / block_s))).alias("block"))
    joins = F.struct(F.greatest(F.col("t") - reach, start).alias("s"), F.col("n").alias("change"))
    leaves = F.struct(F.least(F.col("t") + slide_s, start + block_s).alias("s"), (-F.col("n")).alias("change"))
    # A fixed number of partitions: small as they are, each becomes very many rows.
    parts = int(pane_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_start = Window.partitionBy("word", "block").orderBy("s")
    counts = (copies.select("word", "block", F.inline(F.array(joins, leaves))).repartition(parts, "word", "block")
              .select("word", "s", F.lead("s").over(by_start).alias("until"),
                      F.sum("change").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).alias("n"))
              .where((F.col("n") > 0) & (F.col("until") > F.col("s"))))
    starts = counts.select("word", "n", F.explode(
        F.sequence("s", F.col("until") - slide_s, F.lit(slide_s).cast("bigint"))).alias("s"))
    ws = F.timestamp_seconds("s")
    return starts.select(ws.alias("window_start"),
                         F.timestamp_seconds(F.col("s") + length_s).alias("window_end"), "word", "n")


def tag_counts(posts: DataFrame, ts: str, length: str, lateness: str | None = None,
               col: str = "value") -> DataFrame:
    """Counts of ``#`` tags per tumbling window of ``ts``."""
    t = tokens(posts, ts, col).where(F.col("word").startswith("#"))
    if lateness:
        t = t.withWatermark("ts", lateness)
    return (t.groupBy(F.window("ts", length).alias("w"), F.col("word").alias("tag"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "tag", "n"))


def rank_tags(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags of each finished window (count descending, then tag) and
    the number of distinct tags in the window.  Runs on a static table of
    counts: a stream cannot be ranked, and only finished windows should be."""
    w = Window.partitionBy("length_s", "window_start")
    ranked = counts.withColumn("rank", F.row_number().over(w.orderBy(F.col("n").desc(), "tag")))
    n_tags = counts.groupBy("length_s", "window_start").agg(F.count(F.lit(1)).alias("n_tags"))
    return (ranked.where(F.col("rank") <= k).join(n_tags, ["length_s", "window_start"])
            .select("length_s", "window_start", "rank", "tag", "n", "n_tags"))


def interval_counts(stream: DataFrame, ts: str, interval: str, lateness: str | None = None) -> DataFrame:
    """Rows per tumbling interval of ``ts``."""
    s = stream.withWatermark(ts, lateness) if lateness else stream
    return (s.groupBy(F.window(ts, interval).alias("w")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("w.start").alias("window_start"), "n_rows"))


def fill_empty_intervals(counts: DataFrame, interval_s: int, chunk: int = 1024) -> DataFrame:
    """Every interval from the first to the last counted one, empty ones with 0.

    The list depends on the time span, not on the data volume.  It is generated
    in two steps, chunks of ``chunk`` intervals and then the intervals of each
    chunk, so a long span is spread over many tasks instead of one.
    """
    bounds = counts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    step = F.make_interval(secs=F.lit(interval_s * chunk))
    chunks = bounds.select("hi", F.explode(F.sequence("lo", "hi", step)).alias("c"))
    last = F.least(F.col("hi"), F.col("c") + F.make_interval(secs=F.lit(interval_s * (chunk - 1))))
    every = (chunks.repartition("c")
             .select(F.explode(F.sequence("c", last, F.make_interval(secs=F.lit(interval_s))))
                     .alias("window_start")))
    filled = every.join(counts, "window_start", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))
    return filled.select("window_start", n.alias("n_rows"), (n == 0).alias("is_empty"))
