"""The message feed: post word statistics, staff records and event-time labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import dates as D
from kestrel.functions.parsing import split_fields, strip_one_trailing, whole_number
from kestrel.functions.text import characters, char_length, words, word_total
from kestrel.operators import relational as R
from kestrel.operators.timelines import value_versions
from kestrel.plans.common import read_table, scratch_dir, write_and_read_back
from kestrel.session import ship_library
from kestrel.sinks.files import tuple_lines, write_sequence_file
from kestrel.sinks.topics import encode_records
from kestrel.sources.files import read_sequence_file

STAFF_HEADER = "id|name|salary"
DEFAULT_STOPWORDS = ("the", "a", "and", "of", "to", "in")


def topic_rows(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages").where(F.col("topic") == F.lit(topic))


# ------------------------------------------------------------------ post words

def word_counts(texts: DataFrame, col: str = "value") -> DataFrame:
    """``(word, n)`` over a text column.  Counting is a partial aggregate, so a
    hot word (a trending tag) is combined per partition before the shuffle."""
    return (texts.select(F.explode(words(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count(spark: SparkSession, base_dir: str, min_count: int = 1) -> DataFrame:
    """Occurrences of each word over all posts, at least ``min_count``."""
    counts = word_counts(topic_rows(spark, base_dir, "posts"))
    return counts.where(F.col("n") >= min_count) if min_count > 1 else counts


POST_WORDS_SQL = """
SELECT unnest(CASE WHEN length(rtrim(value, ' ')) > 0 THEN string_split(rtrim(value, ' '), ' ')
                   ELSE []::VARCHAR[] END) AS word
FROM feed_messages WHERE topic = 'posts'
"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS n FROM ({POST_WORDS_SQL}) GROUP BY word"


def word_count_without_stopwords(spark: SparkSession, base_dir: str,
                                 stopwords=DEFAULT_STOPWORDS, target: str | None = None) -> DataFrame:
    """Word counts without stop words (exact, case-sensitive match), saved as
    ``(word,n)`` text lines.  The stop list is a small lookup broadcast to every
    task, so the tokens are filtered where they are produced."""
    stop = spark.createDataFrame([(w,) for w in stopwords], "word STRING")
    tokens = topic_rows(spark, base_dir, "posts").select(F.explode(words("value")).alias("word"))
    kept = tokens.join(F.broadcast(stop), "word", "left_anti")
    counts = write_and_read_back(spark, kept.groupBy("word").agg(F.count(F.lit(1)).alias("n")),
                                 "word_counts")
    tuple_lines(counts, ["word", "n"]).write.text(target or scratch_dir(spark, "word_count_lines"))
    return counts


WORD_COUNT_WITHOUT_STOPWORDS_SQL = f"""
SELECT word, COUNT(*) AS n FROM ({POST_WORDS_SQL})
WHERE word NOT IN ('the', 'a', 'and', 'of', 'to', 'in') GROUP BY word
"""


def frequent_word_chars(spark: SparkSession, base_dir: str, min_count: int = 2) -> DataFrame:
    """Character counts over the distinct words seen at least ``min_count`` times."""
    kept = word_count(spark, base_dir, 1).where(F.col("n") >= min_count)
    return (kept.select(F.explode(characters("word")).alias("ch"))
            .groupBy("ch").agg(F.count(F.lit(1)).alias("n")))


FREQUENT_WORD_CHARS_SQL = f"""
SELECT ch, COUNT(*) AS n FROM (
  SELECT unnest(regexp_extract_all(word, '(?s)(.)', 1)) AS ch
  FROM ({WORD_COUNT_SQL}) WHERE n >= 2)
GROUP BY ch
"""


def text_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of posts, their total characters and their total words."""
    posts = topic_rows(spark, base_dir, "posts")
    return posts.agg(F.count(F.lit(1)).alias("n_messages"),
                     F.sum(char_length("value").cast("bigint")).alias("total_chars"),
                     F.sum(word_total("value").cast("bigint")).alias("total_tokens"))


TEXT_SIZE_SQL = """
SELECT COUNT(*) AS n_messages, CAST(SUM(length(value)) AS BIGINT) AS total_chars,
       CAST(SUM(CASE WHEN length(rtrim(value, ' ')) > 0
                     THEN len(string_split(rtrim(value, ' '), ' ')) ELSE 0 END) AS BIGINT) AS total_tokens
FROM feed_messages WHERE topic = 'posts'
"""


def tokenize_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of each post, with its 1-based position."""
    posts = topic_rows(spark, base_dir, "posts")
    return posts.select("topic", "partition_id", "msg_offset",
                        F.posexplode(words("value")).alias("pos", "token")).select(
        "topic", "partition_id", "msg_offset", (F.col("pos") + 1).alias("position"), "token")


TOKENIZE_POSTS_SQL = """
SELECT topic, partition_id, msg_offset, CAST(generate_subscripts(w, 1) AS INTEGER) AS position,
       unnest(w) AS token
FROM (SELECT topic, partition_id, msg_offset,
             CASE WHEN length(rtrim(value, ' ')) > 0 THEN string_split(rtrim(value, ' '), ' ')
                  ELSE []::VARCHAR[] END AS w
      FROM feed_messages WHERE topic = 'posts')
"""


# ------------------------------------------------------------------ staff records

def staff_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_rows(spark, base_dir, "staff")


def staff_day_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staff key and UTC day, the day's messages joined in delivery order."""
    staff = staff_rows(spark, base_dir).where(F.col("msg_key").isNotNull()).withColumn(
        "day", F.to_date(D.utc_wall("event_ts")))
    return R.concat_ordered(staff, ["msg_key", "day"], "value", ["arrival_ts", "msg_offset"])


STAFF_DAY_HISTORY_SQL = """
SELECT msg_key, CAST(timezone('UTC', event_ts) AS DATE) AS day,
       string_agg(value, ' ; ' ORDER BY arrival_ts, msg_offset, value) AS history, COUNT(*) AS n
FROM feed_messages WHERE topic = 'staff' AND msg_key IS NOT NULL
GROUP BY msg_key, day
"""


def drop_header_and_blanks(spark: SparkSession, base_dir: str, header: str = STAFF_HEADER) -> DataFrame:
    """Staff message lines without header lines and empty lines."""
    return R.drop_header_and_blanks(staff_rows(spark, base_dir).select("value"), header)


DROP_HEADER_AND_BLANKS_SQL = """
SELECT value FROM feed_messages WHERE topic = 'staff' AND value <> 'id|name|salary' AND length(value) > 0
"""


def staff_field_columns(value: str = "value") -> list[Column]:
    parts = split_fields(value, "|")
    return [whole_number(F.get(parts, 0)).alias("id"), F.trim(F.get(parts, 1)).alias("name"),
            whole_number(F.get(parts, 2)).alias("salary")]


def staff_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff messages split into trimmed, typed id, name and salary."""
    return staff_rows(spark, base_dir).select("msg_offset", "value", *staff_field_columns())


STAFF_FIELDS_SQL = """
SELECT msg_offset, value,
       CASE WHEN regexp_full_match(trim(p[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(p[1], ' ') AS BIGINT) END AS id,
       trim(p[2], ' ') AS name,
       CASE WHEN regexp_full_match(trim(p[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(p[3], ' ') AS BIGINT) END AS salary
FROM (SELECT msg_offset, value, string_split(value, '|') AS p FROM feed_messages WHERE topic = 'staff')
"""


def staff_records(staff: DataFrame) -> DataFrame:
    """Well-formed staff records: one trailing ``|`` removed, exactly three
    trimmed fields, whole-number id and salary.  Malformed messages are dropped."""
    parts = split_fields(strip_one_trailing(F.col("value"), "|"), "|")
    recs = staff.select("arrival_ts", "msg_offset", parts.alias("_p"))
    return (recs.where(F.size("_p") == 3)
            .select("arrival_ts", "msg_offset",
                    whole_number(F.get("_p", 0)).alias("id"), F.trim(F.get("_p", 1)).alias("name"),
                    whole_number(F.get("_p", 2)).alias("salary"))
            .where(F.col("id").isNotNull() & F.col("salary").isNotNull()))


STAFF_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def staff_merge_delta(spark: SparkSession, base_dir: str, cutoff: dt.datetime = STAFF_CUTOFF) -> DataFrame:
    """Base records arrive before ``cutoff``, delta records after; per id the
    latest delta record wins, else the latest base record.  The merge is
    written as a new version; the inputs are only read."""
    recs = staff_records(staff_rows(spark, base_dir))
    merged = R.merge_flagged(recs, F.col("arrival_ts") >= F.lit(cutoff), "id",
                             order_by=["arrival_ts", "msg_offset", "name", "salary"])
    return write_and_read_back(spark, merged.select("id", "name", "salary", "source"), "staff_version")


STAFF_RECORDS_SQL = """
SELECT arrival_ts, msg_offset, TRY_CAST(trim(p[1], ' ') AS BIGINT) AS id, trim(p[2], ' ') AS name,
       TRY_CAST(trim(p[3], ' ') AS BIGINT) AS salary
FROM (SELECT arrival_ts, msg_offset,
             string_split(CASE WHEN ends_with(value, '|') THEN left(value, length(value) - 1)
                               ELSE value END, '|') AS p
      FROM feed_messages WHERE topic = 'staff')
WHERE len(p) = 3 AND regexp_full_match(trim(p[1], ' '), '-?[0-9]+')
  AND regexp_full_match(trim(p[3], ' '), '-?[0-9]+')
"""

STAFF_MERGE_DELTA_SQL = f"""
SELECT id, name, salary, source FROM (
  SELECT id, name, salary,
         CASE WHEN arrival_ts >= TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'delta' ELSE 'base' END AS source,
         row_number() OVER (PARTITION BY id ORDER BY
             (arrival_ts >= TIMESTAMPTZ '2026-05-01 00:00:00+00') DESC, arrival_ts DESC,
             msg_offset DESC, name DESC, salary DESC) AS rn
  FROM ({STAFF_RECORDS_SQL}))
WHERE rn = 1
"""


def staff_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each employee's name and salary with the time it was valid, stored as a table."""
    versions = value_versions(staff_records(staff_rows(spark, base_dir)), "id", "arrival_ts", ["msg_offset"],
                              ["name", "salary"])
    return write_and_read_back(spark, versions, "staff_history")


STAFF_VERSION_HISTORY_SQL = f"""
SELECT id, row_number() OVER v AS version, name, salary, arrival_ts AS valid_from, lead(arrival_ts) OVER v AS valid_to
FROM (SELECT *, lag({{'n': name, 's': salary}}) OVER (PARTITION BY id ORDER BY arrival_ts, msg_offset, name, salary) AS before
      FROM ({STAFF_RECORDS_SQL}))
WHERE before IS DISTINCT FROM {{'n': name, 's': salary}}
WINDOW v AS (PARTITION BY id ORDER BY arrival_ts, msg_offset, name, salary)
"""


def staff_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staff key, the time between first and last message as text."""
    staff = staff_rows(spark, base_dir).where(F.col("msg_key").isNotNull())
    spans = staff.groupBy("msg_key").agg(
        D.span_millis(F.min("event_ts"), F.max("event_ts")).alias("span_ms"))
    return spans.withColumn("span_text", D.format_duration("span_ms"))


STAFF_ACTIVITY_SPAN_SQL = """
SELECT msg_key, span_ms,
       printf('%02d hours, %02d mins, %02d seconds', (span_ms // 3600000) % 24,
              (span_ms // 60000) % 60, (span_ms // 1000) % 60) AS span_text
FROM (SELECT msg_key, (epoch_us(MAX(event_ts)) - epoch_us(MIN(event_ts))) // 1000 AS span_ms
      FROM feed_messages WHERE topic = 'staff' AND msg_key IS NOT NULL GROUP BY msg_key)
"""


def publish_staff_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rows encoded as keyless ``id|name|salary`` messages (ready for a topic)."""
    fields = staff_fields(spark, base_dir).where(
        F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("salary").isNotNull())
    return encode_records(fields, ["id", "name", "salary"])


PUBLISH_STAFF_RECORDS_SQL = f"""
SELECT NULL::BLOB AS key, concat(CAST(id AS VARCHAR), '|', name, '|', CAST(salary AS VARCHAR)) AS value
FROM ({STAFF_FIELDS_SQL}) WHERE id IS NOT NULL AND name IS NOT NULL AND salary IS NOT NULL
"""


def staff_sequence_file_round_trip(spark: SparkSession, base_dir: str, key_mode: str = "key") -> DataFrame:
    """Staff messages stored as a SequenceFile (keyed by ``msg_key`` or by null)
    and read back under a caller-given schema."""
    ship_library(spark)
    staff = staff_rows(spark, base_dir).select("msg_key", "value")
    path = scratch_dir(spark, "staff_seq")
    folders = write_sequence_file(staff, path, None if key_mode == "none" else "msg_key", "value")
    return read_sequence_file(spark, folders, "key STRING, value STRING")


STAFF_SEQUENCE_FILE_ROUND_TRIP_SQL = "SELECT msg_key AS key, value FROM feed_messages WHERE topic = 'staff'"


# ------------------------------------------------------------------ event-time labels

def message_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC year, month, day, hour and minute of each message's event time."""
    feed = read_table(spark, base_dir, "feed_messages")
    return D.add_date_parts(feed, "event_ts").select(
        "topic", "partition_id", "msg_offset", "year", "month", "day", "hour", "minute")


MESSAGE_DATE_PARTS_SQL = """
SELECT topic, partition_id, msg_offset, CAST(year(t) AS INTEGER) AS year,
       CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute
FROM (SELECT *, timezone('UTC', event_ts) AS t FROM feed_messages)
"""


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC folder and period labels of each message's event time."""
    feed = read_table(spark, base_dir, "feed_messages")
    return D.add_period_labels(feed, "event_ts").select("msg_offset", *D.PERIOD_LABELS)


PERIOD_LABELS_SQL = """
SELECT msg_offset, strftime(t, '%d-%m-%Y-%H-%M-%S') AS ts_label, strftime(t, '%d') AS day_label,
       strftime(t, '%H') AS hour_label, strftime(t, '%M') AS minute_label,
       strftime(t, '%Y-%m-%d-%H-%M') AS minute_folder, strftime(t, '%Y-%m-%d-%H') AS hour_folder,
       strftime(t, '%Y-%m-%d') AS date_folder
FROM (SELECT *, timezone('UTC', event_ts) AS t FROM feed_messages)
"""


def relative_periods(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """UTC labels of the hours, days and month around each message's event time."""
    feed = read_table(spark, base_dir, "feed_messages")
    return D.add_relative_periods(feed, "event_ts", days).select(
        "msg_offset", "prev_hour", "two_days_ago", "next_hour", "next_hour_folder", "prev_day",
        "days_ago", "prev_month")


RELATIVE_PERIODS_SQL = """
SELECT msg_offset, strftime(t - INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS prev_hour,
       strftime(t - INTERVAL 48 HOUR, '%Y-%m-%d-%H') AS two_days_ago,
       strftime(t + INTERVAL 1 HOUR, '%H') AS next_hour,
       strftime(t + INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS next_hour_folder,
       strftime(CAST(t AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS prev_day,
       strftime(CAST(t AS DATE) - INTERVAL 7 DAY, '%Y-%m-%d') AS days_ago,
       strftime(CAST(t AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
FROM (SELECT *, timezone('UTC', event_ts) AS t FROM feed_messages)
"""


def epoch_labels(messages: DataFrame, col: str = "epoch_text") -> DataFrame:
    """``label`` of epoch-seconds text (US short date-time, UTC)."""
    return messages.withColumn("label", D.epoch_to_text(col))


EPOCH_WALL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}_utc(epoch_text STRING) RETURNS TIMESTAMP_NTZ
RETURN convert_timezone(current_timezone(), 'UTC',
                        CAST(timestamp_seconds(try_cast(trim(epoch_text) AS BIGINT)) AS TIMESTAMP_NTZ))
"""

EPOCH_LABEL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(epoch_text STRING) RETURNS STRING
RETURN concat(month({name}_utc(epoch_text)), '/', day({name}_utc(epoch_text)), '/',
              lpad(pmod(year({name}_utc(epoch_text)), 100), 2, '0'), ' ',
              pmod(hour({name}_utc(epoch_text)) + 11, 12) + 1, ':',
              lpad(minute({name}_utc(epoch_text)), 2, '0'), ' ',
              CASE WHEN hour({name}_utc(epoch_text)) < 12 THEN 'AM' ELSE 'PM' END)
"""


def register_epoch_label(spark: SparkSession, name: str = "epoch_label") -> str:
    """Register the epoch-to-label conversion as a SQL function ``name``.

    It is a SQL function, so calls stay in the JVM and inside code generation.
    """
    spark.sql(EPOCH_WALL_FUNCTION.format(name=name))
    spark.sql(EPOCH_LABEL_FUNCTION.format(name=name))
    return name


def epoch_labels_sql(spark: SparkSession, messages: DataFrame, name: str = "epoch_label") -> DataFrame:
    """The registered function called from SQL over ``(msg_offset, epoch_text)``."""
    register_epoch_label(spark, name)
    messages.createOrReplaceTempView("epoch_messages")
    return spark.sql(f"SELECT msg_offset, epoch_text, {name}(epoch_text) AS label FROM epoch_messages")


# ------------------------------------------------------------------ JSON round trip

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def feed_json_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages written as JSON lines (ISO-8601 UTC times) and read back with an
    inferred schema; time columns are inferred as timestamps."""
    feed = read_table(spark, base_dir, "feed_messages")
    path = scratch_dir(spark, "feed_json")
    feed.write.option("timestampFormat", ISO_MICROS).option("timeZone", "UTC").json(path)
    back = (spark.read.option("inferTimestamp", True).option("timestampFormat", ISO_MICROS)
            .option("prefersDecimal", False).json(path))
    return back.select("topic", "partition_id", "msg_offset", F.col("event_ts").cast("timestamp"),
                       F.col("arrival_ts").cast("timestamp"), "msg_key", "value")


FEED_JSON_ROUND_TRIP_SQL = """
SELECT topic, CAST(partition_id AS BIGINT) AS partition_id, msg_offset, event_ts, arrival_ts, msg_key, value
FROM feed_messages
"""
