"""Streams against their batch twins: several micro-batches, a stop and a
restart from the checkpoint, and replayed batches."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.plans.feed import staff_records, word_counts
from kestrel.sources.tables import SCHEMAS, read_table, table_path
from kestrel.streaming import operators as S
from kestrel.streaming.sinks import (latest, run_available, to_changelog, to_files, upsert_table,
                                     upsert_writer)
from kestrel.streaming.sources import stream_files

FEED = SCHEMAS["feed_messages"]


def bag(df, cols=None):
    cols = cols or df.columns
    out = {}
    for r in df.select(*cols).collect():
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


@pytest.fixture(scope="module")
def drops(tmp_path_factory, sf_small):
    """The feed cut into eight files by arrival order."""
    folder = tmp_path_factory.mktemp("drops")
    table = pq.read_table(table_path(sf_small, "feed_messages"))
    table = table.sort_by("arrival_ts")
    step = -(-table.num_rows // 8)
    for i in range(8):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"feed-{i}.parquet"))
    return str(folder)


def land(drops, landing, names):
    """Copy files in, stamped one second apart so the source sees them in order."""
    os.makedirs(landing, exist_ok=True)
    for n in names:
        target = os.path.join(landing, n)
        if os.path.exists(target):
            continue
        shutil.copy(os.path.join(drops, n), target)
        stamp = 1_700_000_000 + int(n.split("-")[1].split(".")[0])
        os.utime(target, (stamp, stamp))


def run_in_two_parts(spark, drops, tmp_path, build, sink):
    """Land half the files, run, stop; land the rest and resume from the checkpoint."""
    landing, out, cp = (str(tmp_path / p) for p in ("landing", "out", "cp"))
    files = sorted(os.listdir(drops))
    land(drops, landing, files[:4])
    for _ in range(2):
        stream = stream_files(spark, landing, FEED, max_files_per_trigger=1)
        run_available(sink(build(stream), out, cp))
        land(drops, landing, files[4:])
    return out


def test_running_word_count_survives_restart(spark, sf_small, drops, tmp_path):
    posts = lambda s: S.running_counts(s.where(F.col("topic") == "posts"))
    out = run_in_two_parts(spark, drops, tmp_path, posts, to_changelog)
    batch = word_counts(read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "posts"))
    assert bag(latest(spark, out, ["word"])) == bag(batch, ["word", "n"])


def test_sliding_windows_stream_equals_batch(spark, sf_small, drops, tmp_path):
    build = lambda s: S.windowed_counts(s.where(F.col("topic") == "posts"), "event_ts", "3 hours",
                                        "1 hour", "7 hours")
    out = run_in_two_parts(spark, drops, tmp_path, build, to_changelog)
    static = read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "posts")
    batch = S.windowed_counts(static, "event_ts", "3 hours", "1 hour")
    cols = ["window_start", "window_end", "word", "n"]
    assert bag(latest(spark, out, ["window_start", "word"]), cols) == bag(batch, cols)


def test_panes_combine_into_long_windows(spark, sf_small):
    posts = read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "posts")
    direct = S.windowed_counts(posts, "event_ts", "1 hour", "10 minutes")
    panes = S.windowed_counts(posts, "event_ts", "10 minutes")
    combined = S.combine_panes(panes.select("window_start", "word", "n"), 3600, 600)
    cols = ["window_start", "window_end", "word", "n"]
    assert bag(combined, cols) == bag(direct, cols)


def test_archive_file_sink_restart_neither_loses_nor_repeats(spark, sf_small, drops, tmp_path):
    build = lambda s: s.select(F.date_format("arrival_ts", "yyyy-MM-dd").alias("day"), "value")
    sink = lambda df, out, cp: to_files(df, out, cp, fmt="text", partition_by=["day"])
    out = run_in_two_parts(spark, drops, tmp_path, build, sink)
    back = spark.read.schema("value STRING, day STRING").text(out)
    expected = read_table(spark, sf_small, "feed_messages").select(
        F.date_format("arrival_ts", "yyyy-MM-dd").alias("day"), "value")
    assert bag(back, ["day", "value"]) == bag(expected, ["day", "value"])


def test_staff_upsert_is_idempotent_under_replay(spark, sf_small, drops, tmp_path):
    order = ["arrival_ts", "msg_offset", "name", "salary"]
    writer = upsert_writer(str(tmp_path / "table"), "id", order)
    staff = staff_records(read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "staff"))
    first, second = staff.where(F.col("msg_offset") % 2 == 0), staff.where(F.col("msg_offset") % 2 == 1)
    writer(first, 0)
    writer(second, 1)
    once = bag(upsert_table(spark, str(tmp_path / "table"), "id", order, ["id", "name", "salary"]))
    writer(second, 1)  # the same batch delivered again
    again = bag(upsert_table(spark, str(tmp_path / "table"), "id", order, ["id", "name", "salary"]))
    best = staff.groupBy("id").agg(F.max(F.struct(*order)).alias("b")).select(
        "id", F.col("b.name").alias("name"), F.col("b.salary").alias("salary"))
    assert once == again == bag(best)


def test_tags_rank_on_finished_windows(spark, sf_small):
    posts = read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "posts")
    counts = S.tag_counts(posts, "event_ts", "60 seconds").withColumn("length_s", F.lit(60))
    ranked = S.rank_tags(counts, 3)
    per_window = ranked.groupBy("window_start").agg(F.max("rank").alias("top"), F.max("n_tags").alias("k"))
    assert all(r.top == min(3, r.k) for r in per_window.collect())


def test_batch_stats_fill_gaps(spark):
    df = spark.createDataFrame([("2026-03-01 00:00:10",), ("2026-03-01 00:00:50",), ("2026-03-01 00:03:00",)],
                               "t STRING").select(F.to_timestamp("t").alias("arrival_ts"))
    out = S.fill_empty_intervals(S.interval_counts(df, "arrival_ts", "60 seconds"), 60)
    got = sorted((r.window_start.minute, r.n_rows, r.is_empty) for r in out.collect())
    assert got == [(0, 2, False), (1, 0, True), (2, 0, True), (3, 1, False)]


def test_scheduled_runs_resume_from_their_folder(spark, sf_small, tmp_path):
    from kestrel.plans import streams
    root = str(tmp_path / "words")
    first = bag(streams.stream_running_word_count(spark, sf_small, root=root))
    second = bag(streams.stream_running_word_count(spark, sf_small, root=root))
    batch = word_counts(read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "posts"))
    assert first == second == bag(batch, ["word", "n"])
    archive = str(tmp_path / "archive")
    once = bag(streams.stream_archive_files(spark, sf_small, root=archive))
    assert bag(streams.stream_archive_files(spark, sf_small, root=archive)) == once


def test_snapshots_bound_reads_and_keep_results(spark, sf_small, drops, tmp_path):
    from kestrel.streaming.sinks import compact, compact_upserts
    posts = lambda s: S.running_counts(s.where(F.col("topic") == "posts"))
    out = run_in_two_parts(spark, drops, tmp_path, posts, to_changelog)
    before = bag(latest(spark, out, ["word"]))
    upto = compact(spark, out, ["word"])
    assert upto is not None and bag(latest(spark, out, ["word"])) == before
    assert compact(spark, out, ["word"]) == upto

    order = ["arrival_ts", "msg_offset", "name", "salary"]
    table = str(tmp_path / "staff")
    writer = upsert_writer(table, "id", order)
    staff = staff_records(read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "staff"))
    writer(staff.where(F.col("msg_offset") % 3 == 0), 0)
    compact_upserts(spark, table, "id", order, ["id", "name", "salary"])
    writer(staff.where(F.col("msg_offset") % 3 != 0), 1)
    got = bag(upsert_table(spark, table, "id", order, ["id", "name", "salary"]))
    best = staff.groupBy("id").agg(F.max(F.struct(*order)).alias("b")).select(
        "id", F.col("b.name").alias("name"), F.col("b.salary").alias("salary"))
    assert got == bag(best)


def test_staff_upsert_stream_survives_restart(spark, sf_small, drops, tmp_path):
    from kestrel.streaming.sinks import stream_upsert
    order = ["arrival_ts", "msg_offset", "name", "salary"]
    build = lambda s: staff_records(s.where(F.col("topic") == "staff"))
    sink = lambda df, out, cp: stream_upsert(df, "id", order, out, cp)
    out = run_in_two_parts(spark, drops, tmp_path, build, sink)
    staff = staff_records(read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "staff"))
    best = staff.groupBy("id").agg(F.max(F.struct(*order)).alias("b")).select(
        "id", F.col("b.name").alias("name"), F.col("b.salary").alias("salary"))
    assert bag(upsert_table(spark, out, "id", order, ["id", "name", "salary"])) == bag(best)


def test_sliding_counts_by_panes_and_directly_agree_with_batch(spark, sf_small):
    from kestrel.plans import streams
    static = read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "posts")
    cols = ["window_start", "window_end", "word", "n"]
    for length, slide in ((3600, 1200), (2500, 1000)):
        got = streams.stream_sliding_count(spark, sf_small, length, slide)
        want = S.windowed_counts(static, "event_ts", f"{length} seconds", f"{slide} seconds")
        assert bag(got, cols) == bag(want, cols)
