"""Versions and visits against plain Python over small random events."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.timelines import value_versions, visits

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def rows_of(df, *times):
    """Rows as tuples, with the times as seconds since the start."""
    seconds = [((F.unix_micros(c) - int(START.timestamp()) * 1_000_000) / 1_000_000).alias(c) if c in times else c
               for c in df.columns]
    return sorted((tuple(r) for r in df.select(*seconds).collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_versions_match_a_plain_walk(spark, seed):
    rng = random.Random(seed)
    # Few values, so that records often repeat or return; many gaps longer than a stretch.
    records = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(0, 40_000, 50), n, rng.choice(["a", "A", None]), rng.choice([1, 2]))
               for n in range(300)]
    records += records[:40]
    expected, last = [], {}
    for key, second, _, name, pay in sorted(set(records), key=lambda r: r[:3]):
        if key not in last or last[key][2:4] != [name, pay]:
            version = [key, last[key][1] + 1 if key in last else 1, name, pay, float(second), None]
            if key in last:
                last[key][5] = float(second)
            expected.append(version)
            last[key] = version
    df = spark.createDataFrame([(k, at(s), n, name, pay) for k, s, n, name, pay in records],
                               "id INT, t TIMESTAMP, n INT, name STRING, pay INT")
    got = value_versions(df, "id", "t", ["n"], ["name", "pay"])
    assert got.columns == ["id", "version", "name", "pay", "valid_from", "valid_to"]
    assert rows_of(got, "valid_from", "valid_to") == sorted(map(tuple, expected), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_visits_match_a_plain_walk(spark, seed):
    rng = random.Random(seed)
    events = [(rng.choice("aaab"), rng.randrange(0, 20_000, 20), n, rng.choice("xyz")) for n in range(300)]
    # Exactly one pause apart is the same visit.
    events += [("c", 0, 1, "x"), ("c", 100, 2, "y"), ("c", 201, 3, "z")]
    expected = []
    for host, second, _, page in sorted(events):
        if expected and expected[-1][0] == host and second - expected[-1][2] <= 100:
            expected[-1][2], expected[-1][5] = float(second), page
            expected[-1][3] += 1
        else:
            expected.append([host, float(second), float(second), 1, page, page])
    df = spark.createDataFrame([(h, at(s), n, p) for h, s, n, p in events], "host STRING, t TIMESTAMP, n INT, page STRING")
    got = visits(df, "host", "t", ["n"], "page", 100)
    assert rows_of(got, "visit_start", "visit_end") == sorted(map(tuple, expected), key=repr)


def test_no_events_give_no_rows(spark):
    none = spark.createDataFrame([], "id INT, t TIMESTAMP, n INT, v STRING")
    assert value_versions(none, "id", "t", ["n"], ["v"]).count() == 0
    assert visits(none, "id", "t", ["n"], "v", 10).count() == 0
