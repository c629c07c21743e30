"""Column functions against plain-Python statements of the same rules, over
generated inputs (each example is a batch of values, so Spark runs few jobs)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.functions import dates as D
from kestrel.functions.parsing import strip_one_trailing, whole_number
from kestrel.functions.text import characters, words

TEXT = st.text(alphabet=st.sampled_from([" ", "a", "B", "ß", "é", "!", "#", "😀", "\t"]), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_words(s):
    t = s.rstrip(" ")
    return t.split(" ") if t else []


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_words_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [(r.w, r.c) for r in df.select(words("t").alias("w"), characters("t").alias("c")).collect()]
    assert got == [(python_words(v), list(v)) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789 -+.na/")), max_size=8), min_size=1,
                max_size=60))
def test_whole_numbers(spark, values):
    def expected(v):
        t = v.strip(" ")
        body = t[1:] if t.startswith("-") else t
        if not body or not body.isdigit():
            return None
        n = int(t)
        return n if -2**63 <= n < 2**63 else None

    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [expected(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab|")), max_size=6), min_size=1, max_size=40))
def test_one_trailing_separator_removed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [r[0] for r in df.select(strip_one_trailing("t", "|")).collect()]
    assert got == [v[:-1] if v.endswith("|") else v for v in values]


def test_week_of_month_every_day(spark):
    start = dt.date(2025, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(800)]

    def expected(d):
        first = d.replace(day=1)
        offset = (first.weekday() + 1) % 7  # Sunday-first position of the 1st
        return (d.day + offset - 1) // 7 + 1

    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    got = [(r.w, r.n) for r in df.select(D.week_of_month("d").alias("w"), D.weekday_upper("d").alias("n")).collect()]
    assert got == [(expected(d), d.strftime("%A").upper()) for d in days]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=4_000_000_000), min_size=1, max_size=60))
def test_epoch_labels_and_durations(spark, secs):
    def label(s):
        t = dt.datetime.fromtimestamp(s, dt.timezone.utc)
        return f"{t.month}/{t.day}/{t.year % 100:02d} {(t.hour % 12) or 12}:{t.minute:02d} " + (
            "AM" if t.hour < 12 else "PM")

    def duration(ms):
        return f"{ms // 3_600_000 % 24:02d} hours, {ms // 60_000 % 60:02d} mins, {ms // 1000 % 60:02d} seconds"

    df = spark.createDataFrame([(str(s), s * 7) for s in secs], "t STRING, ms BIGINT")
    got = [(r.a, r.b) for r in df.select(D.epoch_to_text("t").alias("a"), D.format_duration("ms").alias("b")).collect()]
    assert got == [(label(s), duration(s * 7)) for s in secs]


def test_decimal_measures_keep_cents(spark):
    from kestrel.functions.parsing import as_decimal
    df = spark.createDataFrame([("12.34",), (" 5 ",), ("",), ("x",), ("1e2",)], "t STRING")
    assert [r[0] for r in df.select(as_decimal("t")).collect()] == [
        Decimal("12.34"), Decimal("5.00"), None, None, Decimal("100.00")]
