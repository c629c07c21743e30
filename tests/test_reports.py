"""Store, customer and web reports: files they leave, restarts, and odd rows.

All rows are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter

from kestrel.plans import customers, documents, weblog
from kestrel.plans.common import scratch_dir
from kestrel.sources.tables import SCHEMAS


def test_address_list_keeps_every_text(spark):
    people = [("Ann", "O\"Neil", "1, Main St", "", "Riverton", "NY", "00501"), (" Zoë ", None, "a\r\nb", "c\rd\n", "\\", "\"", ","),
              (None,) * 7, (None,) * 7, ("",) * 7, ("#x", "'", "\\\"", "\t", " ", "null", "\"\"")]
    path = scratch_dir(spark, "addresses")
    schema = ", ".join(f"{c} STRING" for c in documents.PERSON_COLUMNS)
    documents.write_address_list(spark.createDataFrame(people[:1], schema), path)
    documents.write_address_list(spark.createDataFrame(people, schema).repartition(3), path)
    back = documents.read_address_list(spark, path)
    assert Counter(map(tuple, back.collect())) == Counter(people)
    assert len([f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-")]) == 1


def test_baskets_ignore_repeats_and_keep_rare_pairs(spark):
    items = [(1, 10), (1, 11), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (4, 13)]
    df = customers.bought_together(spark.createDataFrame(items, "order_id BIGINT, product_id BIGINT"))
    assert {tuple(r) for r in df.collect()} == {
        (10, 11, 2, 3, 2, 2 * 4 / 6), (10, 12, 1, 3, 1, 1 * 4 / 3), (11, 12, 1, 2, 1, 1 * 4 / 2)}


def _deliver(spark, base, rows):
    time = dt.datetime(2026, 3, 1, 10, 30, tzinfo=dt.timezone.utc)
    data = [("access_log", 0, n, time, time, None, line) for n, line in rows]
    spark.createDataFrame(data, SCHEMAS["feed_messages"]).coalesce(1).write.mode("append").parquet(
        os.path.join(base, "feed_messages.parquet"))


def test_traffic_counts_a_message_once_over_restarts(spark):
    base, root = scratch_dir(spark, "log"), scratch_dir(spark, "traffic")
    line = '192.0.2.1 - - [t] "GET /cart{} HTTP/1.1" {} 100'
    _deliver(spark, base, [(1, line.format("?a=1", 200)), (2, line.format("", 503) + " more"), (3, "no request"), (1, line.format("?a=1", 200))])
    weblog.stream_site_traffic(spark, base, root)
    _deliver(spark, base, [(2, line.format("", 503) + " more"), (3, "no request"), (4, line.format("", 600)), (0, line.format("/x", 200))])
    hour = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()
    for _ in range(2):
        traffic = weblog.stream_site_traffic(spark, base, root)
        rows = {tuple(r) for r in traffic.selectExpr("unix_seconds(hour_start)", "page", "n_requests", "n_server_errors", "bytes_sent").collect()}
        assert rows == {(hour, "/cart", 3, 1, 300), (hour, "/cart/x", 1, 0, 100)}
    rejected = spark.read.schema("msg_offset BIGINT, line STRING").json(os.path.join(root, "rejected"))
    assert [tuple(r) for r in rejected.select("msg_offset", "line").collect()] == [(3, "no request")]
