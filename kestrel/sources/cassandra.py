"""Wide-column tables through the Spark Cassandra connector.

The connector jar is not bundled; the reader only builds the scan, so the same
selection and filters can run against any format (tests use Parquet).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def read_cassandra(spark: SparkSession, keyspace: str, table: str,
                   columns: Sequence[str] | None = None, key_equals: dict | None = None,
                   like: tuple[str, str] | None = None, fmt: str = CASSANDRA_FORMAT,
                   path: str | None = None, **options) -> DataFrame:
    """Scan ``keyspace.table`` with column selection, key equality and a LIKE filter.

    Key equalities are pushed down to the store as partition-key predicates;
    the LIKE filter runs in Spark after the scan.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == CASSANDRA_FORMAT:
        df = reader.options(keyspace=keyspace, table=table).load()
    else:
        df = reader.load(path)
    for key, value in (key_equals or {}).items():
        df = df.where(F.col(key) == F.lit(value))
    if like is not None:
        df = df.where(F.col(like[0]).like(like[1]))
    if columns:
        df = df.select(*columns)
    return df
