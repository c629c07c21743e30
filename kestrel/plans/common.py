"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import scratch_dir
from kestrel.sources.tables import read_table


def write_and_read_back(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table in a fresh shared folder and return the table.

    Reading back also cuts the lineage, so a later failure recomputes from the
    written table rather than from the sources.
    """
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


__all__ = ["read_table", "scratch_dir", "write_and_read_back"]
