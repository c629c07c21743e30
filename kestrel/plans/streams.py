"""Streaming jobs over the message feed.

Each job reads a table as a file stream (every data file is one unit of
arrival), runs with an ``availableNow`` trigger so it drains what is there and
stops, and returns its final result read back from the sink.  Give ``root`` a
stable folder to keep the sink and the checkpoint between runs: a scheduled run
then processes only the files that arrived since the last one, and a stopped
run resumes without losing or repeating a batch.  Without ``root`` every call
starts afresh in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import utc_day_text
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.plans.common import read_table, scratch_dir
from kestrel.plans.feed import staff_records, word_counts
from kestrel.sources.tables import SCHEMAS, stream_table
from kestrel.streaming import operators as S
from kestrel.streaming import sinks as K
from kestrel.streaming.sinks import (console_writer, latest, run_available,
                                     stream_relay, stream_to_files, stream_upsert, to_changelog,
                                     to_files, upsert_table, upsert_writer, write_batch)
from kestrel.streaming.sources import feed_as_topic_records, stream_files

LATENESS_S = 6 * 3600  # messages arrive up to 6 hours after their event time
FILES_PER_BATCH = 1000
BATCHES_PER_SNAPSHOT = 20
STAFF_ORDER = ["arrival_ts", "msg_offset", "name", "salary"]


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or scratch_dir(spark, name)


def _paths(spark: SparkSession, name: str, root: str | None = None) -> tuple[str, str]:
    base = _root(spark, name, root)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _feed(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    feed = stream_table(spark, base_dir, "feed_messages", FILES_PER_BATCH)
    return feed.where(F.col("topic") == topic) if topic else feed


# ------------------------------------------------------------------ sources and filters

def file_source_rows(spark: SparkSession, folder: str, schema: str, target: str, checkpoint: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Rows of files landing in ``folder`` under a declared schema, appended to
    ``target`` at most ``max_files_per_trigger`` files per micro-batch."""
    rows = stream_files(spark, folder, schema, "parquet", max_files_per_trigger)
    run_available(to_files(rows, target, checkpoint))
    return spark.read.schema(schema).parquet(target)


def stream_topic_source(spark: SparkSession, base_dir: str,
                        topics: Sequence[str] = ("staff", "access_log", "posts"),
                        root: str | None = None) -> DataFrame:
    """The stored message log read as a topic stream: value as text, the
    delivery time as the message timestamp, offsets kept in the checkpoint."""
    out, cp = _paths(spark, "topic_source", root)
    records = feed_as_topic_records(_feed(spark, base_dir), topics)
    run_available(to_files(records, out, cp))
    return spark.read.parquet(out)


def stream_error_filter(spark: SparkSession, base_dir: str, needle: str = "error",
                        root: str | None = None) -> DataFrame:
    """Access-log lines containing ``needle``, appended as they arrive."""
    out, cp = _paths(spark, "error_filter", root)
    logs = S.stream_filter(_feed(spark, base_dir, "access_log"), needle)
    run_available(to_files(logs.select("msg_offset", "arrival_ts", "value"), out, cp))
    return spark.read.parquet(out)


def stream_relay_prefixed(spark: SparkSession, base_dir: str, source_topic: str = "access_log",
                          prefix: str = "relayed: ", brokers: str | None = None,
                          target_topic: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Each message of ``source_topic`` forwarded with ``prefix``.  With brokers
    and a target topic it goes to the Kafka sink, which keeps one producer per
    executor; otherwise to files, and the relayed messages are returned."""
    out, cp = _paths(spark, "relay", root)
    source = _feed(spark, base_dir, source_topic)
    if brokers and target_topic:
        run_available(stream_relay(source, brokers, target_topic, prefix, cp))
        return spark.createDataFrame([], "value STRING")
    run_available(to_files(S.prefixed(source, prefix), out, cp))
    return spark.read.parquet(out)


def stream_to_console(spark: SparkSession, base_dir: str, num_rows: int | None = None,
                      root: str | None = None) -> DataFrame:
    """Dayparts read as a stream and printed batch by batch, every row once;
    returns the rows shown."""
    root = _root(spark, "console", root)
    shown, cp = os.path.join(root, "shown"), os.path.join(root, "checkpoint")
    rows = stream_table(spark, base_dir, "dayparts")
    query = (rows.writeStream.option("checkpointLocation", cp)
             .foreachBatch(console_writer(num_rows, shown)).trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(SCHEMAS["dayparts"]).parquet(shown).select(*rows.columns)


# ------------------------------------------------------------------ archive and keyed table

def archive_rows(feed: DataFrame) -> DataFrame:
    return feed.select(utc_day_text("arrival_ts").alias("day"), "value")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value STRING, day STRING").text(path).select("day", "value")


def stream_archive_files(spark: SparkSession, base_dir: str,
                         root: str | None = None) -> DataFrame:
    """Every message stored as a text line in a folder per UTC arrival day."""
    out, cp = _paths(spark, "archive", root)
    run_available(stream_to_files(archive_rows(_feed(spark, base_dir)), out, cp, fmt="text",
                                  partition_by=["day"]))
    return read_archive(spark, out)


STAFF_COLUMNS = ["id", "name", "salary"]


def stream_staff_upsert(spark: SparkSession, base_dir: str,
                        root: str | None = None) -> DataFrame:
    """Staff messages parsed and upserted by id; the latest record per id wins."""
    out, cp = _paths(spark, "staff_table", root)
    records = staff_records(_feed(spark, base_dir, "staff"))
    run_available(stream_upsert(records, "id", STAFF_ORDER, out, cp))
    return upsert_table(spark, out, "id", STAFF_ORDER, STAFF_COLUMNS)


def stream_fan_out(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each batch goes to the console, the keyed staff table and the text archive,
    in that order, from one persisted read of the batch."""
    root = _root(spark, "fan_out", root)
    table, archive, cp = (os.path.join(root, p) for p in ("staff", "archive", "checkpoint"))
    staff = upsert_writer(table, "id", STAFF_ORDER)

    def staff_sink(batch: DataFrame, batch_id: int) -> None:
        staff(staff_records(batch.where(F.col("topic") == "staff")), batch_id)

    def archive_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(archive_rows(batch), os.path.join(archive, f"batch_id={batch_id}"), "text", ["day"])

    sinks = [K.executor_console, staff_sink, archive_sink]
    run_available(K.stream_fan_out(_feed(spark, base_dir), sinks, cp))
    return upsert_table(spark, table, "id", STAFF_ORDER, STAFF_COLUMNS)


# ------------------------------------------------------------------ word counts

def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feed(spark, base_dir, "posts")


def _counted(stream: DataFrame, count, keys: Sequence[str], paths: tuple[str, str], name: str = "n") -> DataFrame:
    """Count every micro-batch on its own and add the counts up.

    Whenever enough batches have gathered, their totals are stored as a snapshot, so a
    scheduled run adds up one snapshot and the batches since, not the whole history.
    """
    out, cp = paths
    run_available(K.to_counts(stream, count, out, cp))
    K.compact_counts(stream.sparkSession, out, keys, name, BATCHES_PER_SNAPSHOT)
    return K.added_up(stream.sparkSession, out, keys, name)


def stream_batch_word_count(spark: SparkSession, base_dir: str, interval: str = "1 hour",
                            root: str | None = None) -> DataFrame:
    """Post word counts per arrival-time interval; counts restart every interval."""
    return _counted(_posts(spark, base_dir), lambda batch: S.windowed_counts(batch, "arrival_ts", interval),
                    ["window_start", "window_end", "word"], _paths(spark, "interval_words", root))


def stream_running_word_count(spark: SparkSession, base_dir: str,
                              root: str | None = None) -> DataFrame:
    """Post word counts since the stream started; state and offsets are checkpointed."""
    out, cp = _paths(spark, "running_words", root)
    run_available(to_changelog(S.stream_running_count(_posts(spark, base_dir)), out, cp))
    return latest(spark, out, ["word"])


def _pane_windows(spark: SparkSession, base_dir: str, length_s: int, slide_s: int,
                  root: str | None, name: str) -> DataFrame:
    panes = _counted(_posts(spark, base_dir), lambda batch: S.windowed_counts(batch, "event_ts", f"{slide_s} seconds"),
                     ["window_start", "word"], _paths(spark, name, root))
    return S.combine_panes(panes, length_s, slide_s)


def stream_sliding_count(spark: SparkSession, base_dir: str, length_s: int = 30, slide_s: int = 10,
                         root: str | None = None) -> DataFrame:
    """Post word counts over sliding event-time windows; rows count however late they are.

    When the length is a multiple of the slide, each batch is counted in slide-sized
    panes and windows are sums of their panes; otherwise windows are counted directly.
    """
    if length_s % slide_s == 0:
        return _pane_windows(spark, base_dir, length_s, slide_s, root, "sliding_words")
    return _counted(_posts(spark, base_dir), lambda batch: S.windowed_counts(
        batch, "event_ts", f"{length_s} seconds", f"{slide_s} seconds"),
        ["window_start", "window_end", "word"], _paths(spark, "sliding_words", root))


def stream_long_window_count(spark: SparkSession, base_dir: str, length_s: int = 600,
                             slide_s: int = 2, root: str | None = None) -> DataFrame:
    """Post word counts over long windows with a short slide, as sums of slide-sized panes."""
    return _pane_windows(spark, base_dir, length_s, slide_s, root, "pane_words")


def stream_trending_tags(spark: SparkSession, base_dir: str, lengths_s: Sequence[int] = (60, 10),
                         k: int = 10, input_ended: bool = True, root: str | None = None) -> DataFrame:
    """Top ``k`` tags and the number of distinct tags per tumbling window, for each
    window length.

    Tags are counted in panes that every length is a multiple of, and added up to
    windows.  While more input may come (``input_ended=False``) only finished windows
    are ranked: those that ended so long before the newest tag that no message can be
    that late.
    """
    pane = math.gcd(*lengths_s)

    def start(ts: str, length) -> Column:
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / length) * length)

    def count(batch: DataFrame) -> DataFrame:
        tags = S.tokens(batch, "event_ts").where(F.col("word").startswith("#"))
        return tags.groupBy(start("ts", F.lit(pane)).alias("pane"), F.col("word").alias("tag")).agg(F.count(F.lit(1)).alias("n"))

    panes = _counted(_posts(spark, base_dir), count, ["pane", "tag"], _paths(spark, "tags", root))
    length = F.col("length_s")
    windows = (panes.withColumn("length_s", F.explode(F.array(*[F.lit(n) for n in lengths_s])))
               .groupBy("length_s", start("pane", length).alias("window_start"), "tag")
               .agg(F.sum("n").cast("bigint").alias("n")))
    if not input_ended:
        newest = panes.agg(F.max(F.unix_seconds("pane"))).first()[0] or 0
        windows = windows.where(F.unix_seconds("window_start") + length <= newest - LATENESS_S)
    return S.rank_tags(windows, k)


SPLIT = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def stream_add_baseline(spark: SparkSession, base_dir: str, split: dt.datetime = SPLIT,
                        interval: str = "1 hour",
                        root: str | None = None) -> DataFrame:
    """Per-interval post word counts plus a fixed baseline, for words in both.

    The baseline (word counts of posts before ``split``) is a static table, joined
    once to the summed interval counts.
    """
    static_posts = read_table(spark, base_dir, "feed_messages").where(
        (F.col("topic") == "posts") & (F.col("event_ts") < F.lit(split)))
    baseline = word_counts(static_posts).withColumnRenamed("n", "base_n")
    posts = _posts(spark, base_dir).where(F.col("event_ts") >= F.lit(split))
    counts = _counted(posts, lambda batch: S.windowed_counts(batch, "arrival_ts", interval),
                      ["window_start", "word"], _paths(spark, "baseline_words", root))
    return counts.join(broadcast_if_small(baseline), "word").select(
        "window_start", "word", (F.col("n") + F.col("base_n")).alias("n"))


def stream_batch_stats(spark: SparkSession, base_dir: str, interval_s: int = 60,
                       root: str | None = None) -> DataFrame:
    """Rows per arrival interval from the first to the last, empty ones included."""
    counts = _counted(_feed(spark, base_dir), lambda batch: S.interval_counts(batch, "arrival_ts", f"{interval_s} seconds"),
                      ["window_start"], _paths(spark, "batch_stats", root), "n_rows")
    return S.fill_empty_intervals(counts, interval_s)


# ------------------------------------------------------------------ the same results in SQL

def _post_tokens_sql(ts: str) -> str:
    return (f"SELECT {ts} AS ts, unnest(CASE WHEN length(rtrim(value, ' ')) > 0 "
            f"THEN string_split(rtrim(value, ' '), ' ') ELSE []::VARCHAR[] END) AS word "
            f"FROM feed_messages WHERE topic = 'posts'")


def _window_counts_sql(ts: str, length_s: int, slide_s: int) -> str:
    copies = length_s // slide_s
    return f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + {length_s}) AS window_end, word, COUNT(*) AS n
FROM (SELECT word, (epoch_us(ts) // {slide_s * 1_000_000}) * {slide_s} - k * {slide_s} AS s
      FROM ({_post_tokens_sql(ts)}), range(0, {copies}) r(k))
GROUP BY s, word
"""


STREAM_TOPIC_SOURCE_SQL = "SELECT topic, partition_id, msg_offset, arrival_ts, value FROM feed_messages"
STREAM_ERROR_FILTER_SQL = """
SELECT msg_offset, arrival_ts, value FROM feed_messages
WHERE topic = 'access_log' AND contains(value, 'error')
"""
STREAM_RELAY_PREFIXED_SQL = "SELECT 'relayed: ' || value AS value FROM feed_messages WHERE topic = 'access_log'"
STREAM_TO_CONSOLE_SQL = "SELECT * FROM dayparts"
STREAM_ARCHIVE_FILES_SQL = """
SELECT strftime(timezone('UTC', arrival_ts), '%Y-%m-%d') AS day, value FROM feed_messages
"""
STREAM_STAFF_UPSERT_SQL = """
SELECT id, name, salary FROM (
  SELECT id, name, salary, row_number() OVER (PARTITION BY id
         ORDER BY arrival_ts DESC, msg_offset DESC, name DESC, salary DESC) AS rn
  FROM (SELECT arrival_ts, msg_offset, TRY_CAST(trim(p[1], ' ') AS BIGINT) AS id,
               trim(p[2], ' ') AS name, TRY_CAST(trim(p[3], ' ') AS BIGINT) AS salary
        FROM (SELECT arrival_ts, msg_offset,
                     string_split(CASE WHEN ends_with(value, '|') THEN left(value, length(value) - 1)
                                       ELSE value END, '|') AS p
              FROM feed_messages WHERE topic = 'staff')
        WHERE len(p) = 3 AND regexp_full_match(trim(p[1], ' '), '-?[0-9]+')
          AND regexp_full_match(trim(p[3], ' '), '-?[0-9]+')))
WHERE rn = 1
"""
STREAM_FAN_OUT_SQL = STREAM_STAFF_UPSERT_SQL
STREAM_BATCH_WORD_COUNT_SQL = _window_counts_sql("arrival_ts", 3600, 3600)
STREAM_RUNNING_WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS n FROM ({_post_tokens_sql('event_ts')}) GROUP BY word"
STREAM_SLIDING_COUNT_SQL = _window_counts_sql("event_ts", 30, 10)
STREAM_LONG_WINDOW_COUNT_SQL = _window_counts_sql("event_ts", 600, 2)
STREAM_TRENDING_TAGS_SQL = f"""
WITH t AS (SELECT ts, word AS tag FROM ({_post_tokens_sql('event_ts')}) WHERE starts_with(word, '#')),
c AS (SELECT CAST(l AS INTEGER) AS length_s, to_timestamp((epoch_us(ts) // (l * 1000000)) * l) AS window_start,
             tag, COUNT(*) AS n
      FROM t, (VALUES (60), (10)) v(l) GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY length_s, window_start ORDER BY n DESC, tag) AS INTEGER) AS rank,
             COUNT(*) OVER (PARTITION BY length_s, window_start) AS n_tags FROM c)
SELECT length_s, window_start, rank, tag, n, n_tags FROM r WHERE rank <= 10
"""
STREAM_ADD_BASELINE_SQL = f"""
WITH b AS (SELECT word, COUNT(*) AS base_n FROM ({_post_tokens_sql('event_ts')})
           WHERE ts < TIMESTAMPTZ '2026-04-15 00:00:00+00' GROUP BY word),
s AS (SELECT (epoch_us(a) // 3600000000) * 3600 AS w, word, COUNT(*) AS n
      FROM (SELECT arrival_ts AS a, event_ts AS e, unnest(CASE WHEN length(rtrim(value, ' ')) > 0
                   THEN string_split(rtrim(value, ' '), ' ') ELSE []::VARCHAR[] END) AS word
            FROM feed_messages WHERE topic = 'posts')
      WHERE e >= TIMESTAMPTZ '2026-04-15 00:00:00+00' GROUP BY 1, 2)
SELECT to_timestamp(s.w) AS window_start, s.word, s.n + b.base_n AS n FROM s JOIN b ON s.word = b.word
"""
STREAM_BATCH_STATS_SQL = """
WITH c AS (SELECT (epoch_us(arrival_ts) // 60000000) * 60 AS s, COUNT(*) AS n FROM feed_messages GROUP BY 1),
b AS (SELECT MIN(s) AS lo, MAX(s) AS hi FROM c),
g AS (SELECT unnest(generate_series(lo, hi, 60)) AS s FROM b)
SELECT to_timestamp(g.s) AS window_start, coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) = 0 AS is_empty
FROM g LEFT JOIN c ON g.s = c.s
"""
