"""Operators on small tables built in the tests, including awkward rows."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from kestrel.functions import dates as D
from kestrel.functions.parsing import strip_one_trailing, whole_number
from kestrel.functions.text import characters, words
from kestrel.operators import relational as R
from kestrel.operators.layout import customer_rule, partition_by_hash, partition_by_rule, partition_profile
from kestrel.operators.udfs import merge_by_size
from kestrel.plans import feed
from kestrel.plans.datamart import fill_measures, store_matches
from kestrel.sources.files import CORRUPT, parse_delimited
from kestrel.sources.tables import SCHEMAS
from pyspark.sql.types import StructType


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))


def test_words_follow_the_space_rule(spark):
    df = spark.createDataFrame([("a  b ",), ("   ",), ("",), (" lead",), ("Sale sale! straße",), (None,)],
                               "value STRING")
    got = [r[0] for r in df.select(words("value").alias("w")).collect()]
    assert got == [["a", "", "b"], [], [], ["", "lead"], ["Sale", "sale!", "straße"], []]


def test_characters_are_code_points(spark):
    df = spark.createDataFrame([("añ😀",), ("",)], "w STRING")
    assert [r[0] for r in df.select(characters("w")).collect()] == [["a", "ñ", "😀"], []]


def test_whole_numbers_and_trailing_separator(spark):
    df = spark.createDataFrame([(" 12 ",), ("n/a",), ("1.5",), ("",), (None,), ("-3",), ("99999999999999999999",)],
                               "t STRING")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [12, None, None, None, None, -3, None]
    df = spark.createDataFrame([("a|b|",), ("a|b||",), ("a|b",), ("|",)], "t STRING")
    assert [r[0] for r in df.select(strip_one_trailing("t", "|")).collect()] == ["a|b", "a|b|", "a|b", ""]


def test_parse_delimited_quarantines_wrong_field_counts(spark):
    schema = StructType.fromDDL("id BIGINT, name STRING, price DOUBLE")
    lines = spark.createDataFrame([("1,Tent,9.5",), ("2,Kayak,",), ("3,Big, Tent,7",), ("4,,3.0,",),
                                   ("5,x",), ("6,y,notanumber",)], "value STRING")
    out = parse_delimited(lines, schema)
    good = out.where(F.col(CORRUPT).isNull())
    # one trailing separator is removed first, so "2,Kayak," has two fields
    assert rows(good, "id", "name", "price") == [(1, "Tent", 9.5), (4, "", 3.0), (6, "y", None)]
    assert sorted(r[0] for r in out.where(F.col(CORRUPT).isNotNull()).select(CORRUPT).collect()) == [
        "2,Kayak,", "3,Big, Tent,7", "5,x"]


def test_week_of_month_and_weekday(spark):
    days = ["2026-03-01", "2026-03-07", "2026-03-08", "2026-05-01", "2026-05-02", "2026-05-31", "2026-08-31"]
    df = spark.createDataFrame([(d,) for d in days], "d STRING").select(F.to_date("d").alias("d"))
    got = df.select(D.week_of_month("d").alias("w"), D.weekday_upper("d").alias("n")).collect()
    # 2026-03-01 is a Sunday; 2026-05-01 a Friday; 2026-08-01 a Saturday
    assert [(r.w, r.n) for r in got] == [(1, "SUNDAY"), (1, "SATURDAY"), (2, "SUNDAY"), (1, "FRIDAY"),
                                         (1, "SATURDAY"), (6, "SUNDAY"), (6, "MONDAY")]


def test_duration_wraps_hours(spark):
    ms = [0, 999, 61_000, 3_600_000 * 25 + 60_000 * 2 + 3_000]
    df = spark.createDataFrame([(m,) for m in ms], "ms BIGINT")
    assert [r[0] for r in df.select(D.format_duration("ms")).collect()] == [
        "00 hours, 00 mins, 00 seconds", "00 hours, 00 mins, 00 seconds",
        "00 hours, 01 mins, 01 seconds", "01 hours, 02 mins, 03 seconds"]


def test_epoch_label(spark):
    df = spark.createDataFrame([("1772900700",), ("0",), ("abc",), (None,), ("1772856000",)], "t STRING")
    assert [r[0] for r in df.select(D.epoch_to_text("t")).collect()] == [
        "3/7/26 4:25 PM", "1/1/70 12:00 AM", None, None, "3/7/26 4:00 AM"]


def test_relative_periods_cross_month(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 30),)], "ts TIMESTAMP")
    r = D.add_relative_periods(df, "ts", 7).collect()[0]
    assert (r.prev_hour, r.two_days_ago, r.next_hour, r.prev_day, r.days_ago, r.prev_month) == (
        "2026-02-28-23", "2026-02-27-00", "01", "2026-02-28", "2026-02-22", "2026-02")


def test_histogram_edges(spark):
    prices = [0.0, 9.99, 10.0, 99.99, 100.0, -1.0, None, 55.0]
    df = spark.createDataFrame([(1, p) for p in prices], "c INT, price DOUBLE")
    r = R.histogram_by(df, "c", "price").collect()[0]
    assert r.bins == [2, 1, 0, 0, 0, 1, 0, 0, 0, 1]
    assert (r.rejected, r.no_price) == (2, 1)


def test_rank_within_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(1, 10, 5.0), (1, 11, 5.0), (1, 12, None), (1, 9, 7.0), (2, 1, 1.0)],
                               "c INT, id BIGINT, price DOUBLE")
    out = R.rank_within(df, "c", [F.col("price").desc_nulls_last(), F.col("id")])
    assert rows(out, "c", "id", "rank") == [(1, 9, 1), (1, 10, 2), (1, 11, 3), (1, 12, 4), (2, 1, 1)]
    assert rows(R.rank_within(df, "c", [F.col("price").desc_nulls_last(), F.col("id")], k=2),
                "id") == [(1,), (9,), (10,)]


def test_top_group_by_total_tie_and_nulls(spark):
    df = spark.createDataFrame([(5, Decimal("10.00")), (3, Decimal("4.00")), (3, Decimal("6.00")),
                                (8, None), (1, Decimal("1.00"))], "k BIGINT, v DECIMAL(18,2)")
    assert rows(R.top_group_by_total(df, "k", "v"), "k", "total") == [(3, Decimal("10.00"))]


def test_number_rows_across_many_partitions(spark):
    df = spark.range(0, 2000).select((F.col("id") % 97).alias("v"), F.col("id")).repartition(13)
    out = R.number_rows(df, [F.col("v").desc(), F.col("id")]).collect()
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(out, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 2001))
    assert [(r.v, r.id) for r in got] == expected


def test_top_k_positions(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "id BIGINT, price DOUBLE")
    out = R.top_k(df, [F.col("price").desc(), F.col("id")], 4)
    assert rows(out, "position", "id") == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_filter_contains_null_and_negate(spark):
    df = spark.createDataFrame([("Big Tent",), ("tent",), (None,), ("Kayak x",)], "name STRING")
    assert rows(R.filter_contains(df, "name", ["Tent", "Kayak"]), "name") == [("Big Tent",), ("Kayak x",)]
    assert rows(R.filter_contains(df, "name", ["Tent", "Kayak"], True), "name") == [(None,), ("tent",)]


def test_merge_delta_prefers_delta_then_latest(spark):
    base = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 5, "d")], "id INT, v INT, name STRING")
    delta = spark.createDataFrame([(3, 1, "x"), (4, 1, "y"), (3, 0, "z")], "id INT, v INT, name STRING")
    out = R.merge_delta(base, delta, "id", ["v"])
    assert rows(out, "id", "v", "name", "source") == [
        (1, 2, "b", "base"), (2, 1, "c", "base"), (3, 1, "x", "delta"), (4, 1, "y", "delta")]


def test_concat_ordered_keeps_repeats(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 2, "b"), ("j", 1, "z")],
                               "key STRING, t INT, value STRING")
    out = R.concat_ordered(df, ["key"], "value", ["t"])
    assert rows(out, "key", "history", "n") == [("j", "z", 1), ("k", "a ; b ; b", 3)]


def test_store_numbers_match_across_padding(spark):
    fact = spark.createDataFrame(
        [("o1", "840", "00417"), ("o2", "840", "417"), ("o3", "840", None), ("o4", "840", "x1"),
         ("o5", "124", "417"), ("o6", "840", "0099")], "order_key STRING, territory_code STRING, store_code STRING")
    offers = spark.createDataFrame([("840", "417", "2026-01-01", None), ("840", "0417", "2026-01-01", None),
                                    ("840", "99", "2026-01-01", None)], SCHEMAS["store_offers"])
    out = store_matches(fact, offers)
    assert rows(out, "order_key", "store_id") == [("o1", "0417"), ("o1", "417"), ("o2", "0417"),
                                                  ("o2", "417"), ("o6", "99")]


def test_fill_measures_null_tax_gives_zero_gross(spark):
    df = spark.createDataFrame([("10.50", "1.25", "3", None), ("10.50", None, "", "x"), ("", "1.00", None, "7")],
                               "net_amount STRING, tax_amount STRING, item_qty STRING, order_seconds STRING")
    for c in ["digital_offer_id", "customer_ref", "offer_id"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = fill_measures(df).collect()
    assert [(r.net_amount, r.gross_amount, r.item_qty, r.order_seconds) for r in out] == [
        (Decimal("10.50"), Decimal("11.75"), 3, 0), (Decimal("10.50"), Decimal("0.00"), 0, 0),
        (Decimal("0.00"), Decimal("0.00"), 0, 7)]


def test_partitions_hold_their_keys(spark):
    df = spark.createDataFrame([(i, None if i % 7 == 0 else i % 5) for i in range(200)], "id INT, k INT")
    hashed = partition_by_hash(df, "k", 6)
    per_key = hashed.groupBy("k").agg(F.count_distinct("partition").alias("p")).collect()
    assert all(r.p == 1 for r in per_key)
    actual = hashed.select("partition", F.spark_partition_id().alias("real")).collect()
    assert all(r.partition == r.real for r in actual)
    ruled = partition_by_rule(df.withColumnRenamed("k", "customer_id"), customer_rule(), 2)
    assert rows(partition_profile(ruled, "customer_id"), "partition", "n_rows", "n_keys") == [
        (0, 97, 3), (1, 103, 3)]


def test_split_tokens_on_other_separators(spark):
    from kestrel.functions.text import split_tokens
    df = spark.createDataFrame([("a|b||c||",), ("ab",), ("",)], "t STRING")
    assert [r[0] for r in df.select(split_tokens("t", "|")).collect()] == [["a", "b", "", "c"], ["ab"], []]
    assert [r[0] for r in df.select(split_tokens("t", "")).collect()][1] == ["a", "b"]


def test_registered_pandas_function_agrees_with_native_label(spark):
    import pandas as pd

    from kestrel.operators.udfs import register_scalar

    def label(epoch: pd.Series) -> pd.Series:
        secs = pd.to_numeric(epoch, errors="coerce")
        ts = pd.to_datetime(secs, unit="s", utc=True)
        out = ts.map(lambda t: None if pd.isna(t) else
                     f"{t.month}/{t.day}/{t.strftime('%y')} {(t.hour % 12) or 12}:{t.minute:02d} "
                     f"{'AM' if t.hour < 12 else 'PM'}")
        return out.astype(object)

    register_scalar(spark, "py_epoch_label", label, "string")
    df = spark.createDataFrame([("1772900700",), ("0",), ("x",), (None,), ("1772942400",)], "t STRING")
    df.createOrReplaceTempView("epochs")
    got = spark.sql("SELECT py_epoch_label(t) AS a FROM epochs").collect()
    native = df.select(D.epoch_to_text("t").alias("b")).collect()
    assert [r.a for r in got] == [r.b for r in native]


def test_tokenize_rows_and_arrays(spark):
    from kestrel.functions.text import tokenize
    df = spark.createDataFrame([(1, "a  b "), (2, "   "), (3, "x")], "id INT, t STRING")
    assert rows(tokenize(df, "t"), "id", "position", "token") == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"),
                                                                  (3, 1, "x")]
    assert rows(tokenize(df, "t", flatten=False), "id", "tokens") == [(1, ["a", "", "b"]), (2, []), (3, ["x"])]


def test_format_rows_line_and_map(spark):
    from kestrel.functions.formatting import format_rows
    df = spark.createDataFrame([(1, None, "OPEN")], "order_id BIGINT, customer_id BIGINT, status STRING")
    r = format_rows(df, ["order_id", "customer_id", "status"], key="order_id").first()
    assert r.line == "order_id: 1, customer_id: null, status: OPEN"
    assert r.fields == {"order_id": "1", "customer_id": None, "status": "OPEN"}


def test_json_records_flag_bad_and_unknown_keys(spark):
    from kestrel.functions.parsing import parse_json_records
    # made-up documents for the test, one truncated and one with an extra key
    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": 2, "c": 3}',), ('{"a": 3',), ("[1, 2]",),
                                (None,)], "t STRING")
    strict = parse_json_records(df, "t", "a INT, b STRING, _corrupt_record STRING", ["a", "b"])
    assert [r.is_good for r in strict.collect()] == [True, False, False, False, False]
    loose = parse_json_records(df, "t", "a INT, b STRING, _corrupt_record STRING")
    assert [r.is_good for r in loose.collect()] == [True, True, False, False, False]


def test_take_ordered_reverse_and_nested_filter(spark):
    df = spark.createDataFrame([(i, (f"c{i % 2}",)) for i in range(6)], "id INT, address STRUCT<city: STRING>")
    assert rows(R.take_ordered(df, [F.col("id")], 2, reverse=True), "position", "id") == [(1, 5), (2, 4)]
    assert rows(R.filter_nested(df, "address.city", "c1"), "id") == [(1,), (3,), (5,)]


def test_stream_sources_build_without_connecting(spark):
    from kestrel.streaming.sources import normalize_topic_records, stream_socket
    lines = stream_socket(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value"]
    # records shaped like the broker source's rows, made up for the test
    raw = spark.createDataFrame(
        [("posts", 0, 7, dt.datetime(2026, 3, 1, 12, 0), bytearray(b"hi #tag"), None)],
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, key BINARY")
    assert [tuple(r) for r in normalize_topic_records(raw).collect()] == [
        ("posts", 0, 7, dt.datetime(2026, 3, 1, 12, 0), "hi #tag")]


def test_session_options_for_large_jobs():
    from kestrel.session import DEFAULT_CONF, LARGE_STATE_CONF
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert "RocksDB" in LARGE_STATE_CONF["spark.sql.streaming.stateStore.providerClass"]


def test_partial_results_are_merged_with_others_of_their_size():
    merged = []

    def merge(parts):
        merged.append(len(parts))
        return parts.groupby("k", as_index=False).sum()

    parts = [pd.DataFrame({"k": range(i * 10, i * 10 + 10), "n": 1}) for i in range(256)]
    result = merge_by_size(iter([*parts, parts[0], parts[0].head(0)]), merge)
    assert len(result) == 2560 and result["n"].sum() == 2570
    # Each row is merged 8 times to join 256 parts, and once more at the end.
    assert sum(merged) <= 2570 * 9
    assert merge_by_size(iter([parts[0].head(0)]), merge) is None


def test_incremental_load_scans_its_table_once(spark, sf_small, monkeypatch):
    plans = []
    monkeypatch.setattr(feed, "write_and_read_back", lambda spark, df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    feed.staff_merge_delta(spark, sf_small)
    assert plans[0].count("FileScan") == 1
