"""Ties, boundaries and empty input on small tables built in the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kestrel.operators import relational as R
from kestrel.plans.feed import word_counts
from kestrel.plans.retail import daily_revenue_of, order_totals, top_customer_per_day_of
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming import operators as S

UTC = dt.timezone.utc


def orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def items(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_items"])


def day(d, h=0):
    return dt.datetime(2026, 3, d, h, tzinfo=UTC)


def test_top_customer_tie_goes_to_smallest_customer(spark):
    o = orders(spark, [(1, day(1), 9, "COMPLETE"), (2, day(1), 4, "COMPLETE"), (3, day(1), None, "COMPLETE"),
                       (4, day(2), 5, "CLOSED")])
    i = items(spark, [(10, 1, 100, 1, Decimal("50.00"), Decimal("50.00")),
                      (11, 2, 100, 1, Decimal("50.00"), Decimal("50.00")),
                      (12, 3, 100, 1, Decimal("99.00"), Decimal("99.00")),
                      (13, 4, 100, 1, None, Decimal("5.00"))])
    got = [tuple(r) for r in top_customer_per_day_of(o, i).collect()]
    assert got == [(dt.date(2026, 3, 1), 4, Decimal("50.00"))]


def test_daily_revenue_counts_repeats_and_drops_orphans(spark):
    o = orders(spark, [(1, day(1, 23), 7, "COMPLETE"), (2, day(2), 7, "PENDING"), (3, day(3), 8, "CLOSED")])
    row = (10, 1, 100, 1, Decimal("10.00"), Decimal("10.00"))
    i = items(spark, [row, row, (11, 2, 100, 1, None, Decimal("1.00")), (12, 99, 100, 1, Decimal("5.00"),
                                                                          Decimal("5.00"))])
    got = sorted(tuple(r) for r in daily_revenue_of(o, i).collect())
    assert got == [(dt.date(2026, 3, 1), Decimal("20.00"), 2, 1), (dt.date(2026, 3, 2), None, 1, 1)]


def test_order_total_threshold_is_inclusive(spark):
    i = items(spark, [(1, 1, 1, 1, Decimal("999.99"), Decimal("1.00")), (2, 1, 1, 1, Decimal("0.01"), Decimal("1.00")),
                      (3, 2, 1, 1, Decimal("999.99"), Decimal("1.00"))])
    totals = order_totals(i).where(F.col("order_total") >= F.lit("1000.00").cast("decimal(38,2)"))
    assert [tuple(r) for r in totals.collect()] == [(1, Decimal("1000.00"))]


def test_header_copies_anywhere_are_dropped(spark):
    lines = spark.createDataFrame([("id|name|salary",), ("1|a|2",), ("",), ("id|name|salary",), (" ",)],
                                  "value STRING")
    assert [r.value for r in R.drop_header_and_blanks(lines, "id|name|salary").collect()] == ["1|a|2", " "]


def test_empty_inputs_give_empty_results(spark):
    empty_posts = spark.createDataFrame([], "value STRING, event_ts TIMESTAMP, arrival_ts TIMESTAMP")
    assert word_counts(empty_posts).count() == 0
    assert daily_revenue_of(orders(spark, []), items(spark, [])).count() == 0
    assert R.histogram_by(spark.createDataFrame([], "c INT, price DOUBLE"), "c", "price").count() == 0
    assert R.number_rows(spark.createDataFrame([], "v INT"), [F.col("v")]).count() == 0
    assert S.windowed_counts(empty_posts, "event_ts", "30 seconds", "10 seconds").count() == 0
    assert S.fill_empty_intervals(S.interval_counts(empty_posts, "arrival_ts", "60 seconds"), 60).count() == 0
    assert S.combine_panes(spark.createDataFrame([], "window_start TIMESTAMP, word STRING, n BIGINT"),
                           600, 2).count() == 0
    top = R.top_group_by_total(spark.createDataFrame([], "k BIGINT, v DECIMAL(18,2)"), "k", "v")
    assert top.count() == 0


def test_long_windows_list_only_counted_words(spark):
    panes = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 0), "a", 2),
                                   (dt.datetime(2026, 3, 1, 0, 0, 4), "a", 1)],
                                  "window_start TIMESTAMP, word STRING, n BIGINT")
    out = S.combine_panes(panes, 10, 2).collect()
    counts = sorted((r.window_start.second if r.window_start.minute == 0 else r.window_start.second - 60, r.n)
                    for r in out)
    # windows of 10 s every 2 s holding 00:00 start at -8..0; those holding 00:04 at -4..4
    assert counts == [(-8, 2), (-6, 2), (-4, 3), (-2, 3), (0, 3), (2, 1), (4, 1)]
    assert all(r.n > 0 for r in out)


def test_long_windows_do_not_sum_a_copy_of_each_pane_per_window(spark):
    start = dt.datetime(2026, 3, 1)
    counted = {(w, i): i % 3 + 1 for w in "ab" for i in [*range(0, 40), *range(90, 95), 700]}
    panes = spark.createDataFrame([(start + dt.timedelta(seconds=2 * i), w, n) for (w, i), n in counted.items()],
                                  "window_start TIMESTAMP, word STRING, n BIGINT")
    out = S.combine_panes(panes, 20, 2)
    expected = {}
    for (w, i), n in counted.items():
        for k in range(i - 9, i + 1):
            expected[w, k] = expected.get((w, k), 0) + n
    first = F.unix_seconds(F.lit("2026-03-01").cast("timestamp"))
    rows = out.select("word", ((F.unix_seconds("window_start") - first) / 2).cast("int"), "n").collect()
    assert len(rows) == len(expected) and {(r[0], r[1]): r[2] for r in rows} == expected
    assert "Aggregate" not in out._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("a ", "b"), (None, None), (None, None)], "x STRING, y STRING")
    out = R.distinct_rows(rows)
    compared, dealt = out._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("a", None), ("a ", "b"), (None, None)], key=str)
    assert "Aggregate" in compared and "Aggregate" not in dealt
