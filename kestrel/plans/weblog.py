"""The web server's log in the message feed: visits, and traffic as it arrives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.timelines import visits
from kestrel.plans.common import read_table, scratch_dir
from kestrel.plans.streams import BATCHES_PER_SNAPSHOT, FILES_PER_BATCH
from kestrel.sources.tables import stream_table
from kestrel.streaming import sinks as K

# host - - [time] "method target protocol" status bytes, and any text after that
REQUEST = r'(?s)\A[^ ]+ - - \[[^ ]+\] "[^ ]+ [^ ]+ [^ ]+" [0-9]{3} [0-9]+( .*)?\z'
MESSAGE = ["partition_id", "msg_offset"]


def with_request(log: DataFrame) -> DataFrame:
    """Log messages with the ``host``, ``page``, ``status`` and ``bytes`` of their request.

    The page is the target up to its first ``?``.  All four are null where the line is no request.
    """
    parts = F.when(F.col("value").rlike(REQUEST), F.split("value", " ", 10))
    return (log.withColumn("_parts", parts)
            .withColumns({"host": F.get("_parts", 0), "page": F.substring_index(F.get("_parts", 5), "?", 1),
                          "status": F.get("_parts", 7).cast("int"), "bytes": F.get("_parts", 8).try_cast("bigint")})
            .drop("_parts"))


def site_visits(spark: SparkSession, base_dir: str, pause_s: int = 1800) -> DataFrame:
    """Requests of each host grouped into visits, which end with a pause of over ``pause_s`` seconds."""
    log = read_table(spark, base_dir, "feed_messages").where(F.col("topic") == "access_log")
    requests = (with_request(log).where(F.col("host").isNotNull())
                .select(*MESSAGE, "event_ts", "host", "page").distinct())
    found = visits(requests, "host", "event_ts", MESSAGE, "page", pause_s)
    return found.select("host", "visit_start", "visit_end", F.col("n_events").alias("n_requests"),
                        F.col("first_value").alias("entry_page"), F.col("last_value").alias("exit_page"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests, server errors and bytes sent per UTC hour and page."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)
    return requests.groupBy(hour.alias("hour_start"), "page").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status").between(500, 599)).alias("n_server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_sent"))


def stream_site_traffic(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Live traffic per hour and page; every message counts once, however late or often it arrives.

    Below ``root``, ``messages`` keeps the requests counted so far, ``rejected`` the lines that
    are no requests, and ``traffic`` the counts of every micro-batch.  With the same ``root`` a
    later run goes on where the last one stopped.
    """
    root = root or scratch_dir(spark, "site_traffic")
    messages, rejected, traffic = (os.path.join(root, name) for name in ("messages", "rejected", "traffic"))

    def store(batch: DataFrame, batch_id: int) -> None:
        line = F.when(F.col("host").isNull(), F.col("value")).alias("line")
        parsed = with_request(batch).select(*MESSAGE, "event_ts", "page", "status", "bytes", line)
        new = K.write_first_deliveries(parsed, batch_id, messages, MESSAGE)
        K.write_batch(new.where(F.col("page").isNull()).select(*MESSAGE, "event_ts", "line"),
                      os.path.join(rejected, f"{K.BATCH}={batch_id}"), "json")
        K.write_batch(hourly_traffic(new.where(F.col("page").isNotNull())), os.path.join(traffic, f"{K.BATCH}={batch_id}"))

    log = stream_table(spark, base_dir, "feed_messages", FILES_PER_BATCH).where(F.col("topic") == "access_log")
    K.run_available(log.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
                    .foreachBatch(store).trigger(availableNow=True).start())
    keys, counts = ["hour_start", "page"], ["n_requests", "n_server_errors", "bytes_sent"]
    K.compact_counts(spark, traffic, keys, counts, BATCHES_PER_SNAPSHOT)
    return K.added_up(spark, traffic, keys, counts)


REQUESTS_SQL = r"""
SELECT partition_id, msg_offset, event_ts, p[1] AS host, string_split(p[6], '?')[1] AS page,
       CAST(p[8] AS INTEGER) AS status, CAST(p[9] AS BIGINT) AS bytes
FROM (SELECT DISTINCT partition_id, msg_offset, event_ts, string_split(value, ' ') AS p FROM feed_messages
      WHERE topic = 'access_log' AND regexp_full_match(value,
            '(?s)[^ ]+ - - \[[^ ]+\] "[^ ]+ [^ ]+ [^ ]+" [0-9]{3} [0-9]+( .*)?'))
"""

SITE_VISITS_SQL = f"""
WITH r AS (SELECT *, lag(event_ts) OVER w AS before FROM ({REQUESTS_SQL})
           WINDOW w AS (PARTITION BY host ORDER BY event_ts, partition_id, msg_offset)),
v AS (SELECT *, COUNT(*) FILTER (before IS NULL OR event_ts - before > INTERVAL 30 MINUTE) OVER
                (PARTITION BY host ORDER BY event_ts, partition_id, msg_offset) AS visit FROM r)
SELECT host, MIN(event_ts) AS visit_start, MAX(event_ts) AS visit_end, COUNT(*) AS n_requests,
       first(page ORDER BY event_ts, partition_id, msg_offset) AS entry_page,
       last(page ORDER BY event_ts, partition_id, msg_offset) AS exit_page
FROM v GROUP BY host, visit
"""

STREAM_SITE_TRAFFIC_SQL = f"""
SELECT to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS hour_start, page, COUNT(*) AS n_requests,
       COUNT(*) FILTER (status BETWEEN 500 AND 599) AS n_server_errors, CAST(SUM(bytes) AS BIGINT) AS bytes_sent
FROM ({REQUESTS_SQL}) GROUP BY 1, 2
"""
