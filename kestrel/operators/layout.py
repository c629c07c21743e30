"""Data layout: hash and rule partitioning, partition profiles, bucketed lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


def partition_by_hash(df: DataFrame, keys: Sequence[str] | str, n: int,
                      name: str = "partition") -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys sit together, and
    report each row's partition.  Null keys form one group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.repartition(n, *keys).withColumn(name, F.spark_partition_id())


def partition_by_rule(df: DataFrame, rule: Column, n: int, name: str = "partition") -> DataFrame:
    """Route each row to the partition number ``rule`` computes (0..n-1)."""
    return df.repartitionById(n, rule.cast("int")).withColumn(name, F.spark_partition_id())


def customer_rule(col: str = "customer_id") -> Column:
    """Null or id below 2 go to partition 0, every other id to partition 1."""
    c = F.col(col)
    return F.when(c.isNull() | (c < 2), F.lit(0)).otherwise(F.lit(1))


def partition_profile(df: DataFrame, key: str, partition: str = "partition") -> DataFrame:
    """Rows and distinct keys (null counted as one value) per partition."""
    return (df.groupBy(partition)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("n_keys")))


def bucket_of(col: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, key: str, buckets: int, path: str, files_per_bucket: int = 1) -> None:
    """Store ``df`` in ``buckets`` folders by a hash of ``key``.

    A lookup of one key then lists and reads a single folder.  Rows are
    shuffled on (bucket, spread) so each folder gets ``files_per_bucket`` files
    written by as many tasks; the spread splits a bucket that holds a hot key.
    """
    b = bucket_of(F.col(key), buckets)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_bucket))
    (df.withColumn(BUCKET, b).withColumn("_spread", spread)
     .repartition(buckets * files_per_bucket, BUCKET, "_spread").drop("_spread")
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(path))


def lookup_bucketed(spark: SparkSession, path: str, key: str, value, buckets: int,
                    schema: str) -> DataFrame:
    """All rows with ``key == value`` from a layout made by :func:`write_bucketed`.

    The bucket of ``value`` is a constant expression, so the filter on the
    folder column prunes every other bucket before any file is opened.
    """
    df = spark.read.schema(f"{schema}, {BUCKET} INT").parquet(path)
    key_type = df.schema[key].dataType
    lit = F.lit(value).cast(key_type)
    return (df.where((F.col(BUCKET) == bucket_of(lit, buckets)) & (F.col(key) == lit))
            .drop(BUCKET))
