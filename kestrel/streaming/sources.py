"""Streaming sources: files landing in a folder, a socket, and message topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_files(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Rows of files added to ``path``; files already there are read first.

    The schema is declared up front (a stream cannot infer it), and
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of text from a TCP socket (``value``).  Nothing connects until the
    query starts; the socket source is not replayable, so use it for watching,
    not for results that must survive a restart."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_kafka(spark: SparkSession, brokers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest", **options) -> DataFrame:
    """Message values of ``topics`` as text, with topic, partition, offset and the
    broker timestamp.  Read offsets live in the query's checkpoint."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
           .options(**options).load())
    return normalize_topic_records(raw)


def normalize_topic_records(raw: DataFrame) -> DataFrame:
    """Broker records to ``topic, partition_id, msg_offset, arrival_ts, value``."""
    return raw.select("topic", F.col("partition").alias("partition_id"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("value").cast("string").alias("value"))


def feed_as_topic_records(feed: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """A stored message log in the shape :func:`stream_kafka` returns."""
    if topics:
        feed = feed.where(F.col("topic").isin(list(topics)))
    return feed.select("topic", "partition_id", "msg_offset", "arrival_ts", "value")
