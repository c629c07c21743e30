"""Message topics: encode rows as messages and publish them through the Kafka sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_records(df: DataFrame, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """One keyless message per row: ``key`` null, ``value`` the columns joined by ``sep``."""
    value = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    return df.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_records(messages: DataFrame, brokers: str, topic: str, **options) -> None:
    """Send encoded messages to ``topic``.  The sink keeps one producer per executor."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic)
     .options(**options).save())
