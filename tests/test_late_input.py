"""Streams that resume with late files, and other cases where rows once got lost."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.dates import utc_wall
from kestrel.functions.parsing import json_object_with_keys
from kestrel.operators.relational import number_rows
from kestrel.plans import streams
from kestrel.plans.documents import document_checks
from kestrel.sinks.files import write_snapshot
from kestrel.sources.tables import read_table, stream_table
from kestrel.streaming.sinks import added_up, compact_counts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_find_table_folders_by_path_and_uri(spark, sf_small, tmp_path):
    read_table(spark, sf_small, "feed_messages").repartition(3).write.parquet(str(tmp_path / "feed_messages.parquet"))
    for base in (str(tmp_path), f"file://{tmp_path}"):
        rows = streams.stream_topic_source(spark, base)
        assert rows.count() == read_table(spark, sf_small, "feed_messages").count()
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "dayparts")


@pytest.mark.parametrize("job", [streams.stream_batch_word_count, streams.stream_batch_stats, streams.stream_sliding_count,
                                 streams.stream_trending_tags, streams.stream_add_baseline])
def test_resumed_stream_counts_late_files(spark, sf_small, tmp_path, job):
    feed = read_table(spark, sf_small, "feed_messages").where(F.col("msg_offset") % 10 == 0)
    early = feed.where("arrival_ts < '2026-04-10'")
    table = str(tmp_path / "feed_messages.parquet")
    # The later half lands first, the earlier one with the resumed run.
    feed.exceptAll(early).coalesce(1).write.parquet(table)
    root = str(tmp_path / "root")
    job(spark, str(tmp_path), root=root)
    early.coalesce(1).write.mode("append").parquet(table)
    assert _rows(job(spark, str(tmp_path), root=root)) == _rows(job(spark, str(tmp_path)))


def test_snapshots_of_counts_stand_for_the_batches_before(spark, sf_small, tmp_path, monkeypatch):
    feed = read_table(spark, sf_small, "feed_messages").where("topic = 'posts' and msg_offset % 10 < 3")
    table, root = str(tmp_path / "feed_messages.parquet"), str(tmp_path / "root")
    keys = ["window_start", "window_end", "word"]
    for part in range(3):
        feed.where(F.col("msg_offset") % 10 == part).coalesce(1).write.mode("append").parquet(table)
        # The second run stores a snapshot, the third adds its own batch to that.
        monkeypatch.setattr(streams, "BATCHES_PER_SNAPSHOT", 2 if part == 1 else 100)
        counted = streams.stream_batch_word_count(spark, str(tmp_path), root=root)
        assert _rows(counted) == _rows(streams.stream_batch_word_count(spark, str(tmp_path)))
    read = {f.split("/out/")[1].rsplit("/", 1)[0] for f in counted.inputFiles()}
    assert read == {"_snapshots/upto=1", "batch_id=2"}
    out = str(tmp_path / "root" / "out")
    assert compact_counts(spark, out, keys, least_batches=2) == 1
    assert compact_counts(spark, out, keys) == 2 == compact_counts(spark, out, keys)
    assert _rows(added_up(spark, out, keys)) == _rows(counted)


def test_open_windows_are_not_ranked_while_input_may_come(spark, sf_small):
    every = streams.stream_trending_tags(spark, sf_small)
    finished = streams.stream_trending_tags(spark, sf_small, input_ended=False)
    newest = every.agg(F.max("window_start")).first()[0]
    assert finished.agg(F.max("window_start")).first()[0] <= newest - dt.timedelta(hours=5, minutes=59)


def test_numbering_keeps_rows_with_other_columns(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.col("id").alias("other"))
    numbered = number_rows(rows, [F.col("k")])
    assert numbered.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first() \
        == (1_000_000, 1_000_000, 1, 1_000_000)
    assert numbered.where("position <= 3").orderBy("position").select("k").collect() == rows.orderBy("k").limit(3).select("k").collect()


def test_snapshot_has_as_many_files_as_asked(spark, tmp_path):
    path = write_snapshot(spark.range(3).coalesce(1), str(tmp_path), dt.datetime(2026, 3, 1), files=7)
    assert sum(name.startswith("part-") for name in os.listdir(path)) == 7
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_documents_are_one_json_object(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ['{"first": "A"}', '{"first": "A"} junk', '{"first": "A"}{"first": "B"}', '{"address": {"city": "X", "odd": 1}}',
                 '{"first": "A"}] junk', '{"first": "A"}} junk', '{"first": "A"}, "w": 1', '{"first": "A"}, {"first": "B"}', "", None]
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        good = [r[0] for r in df.select(document_checks(F.col("t"))[1]).collect()]
        assert good == [True] + [False] * 9
        assert df.where(json_object_with_keys("t", "first STRING, _corrupt_record STRING")[1]).count() == 2
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_utc_fields_in_an_hour_that_the_session_repeats(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        seconds = [int(dt.datetime(2026, 4, 4, h, 30, tzinfo=dt.timezone.utc).timestamp()) for h in (15, 16)]
        df = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.hour(utc_wall(F.timestamp_seconds("s"))))
        assert [r[0] for r in df.collect()] == [15, 16]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
