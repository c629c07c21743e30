"""Format round trips: overwrite, key-value output formats and serialized records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.common import read_table, scratch_dir
from kestrel.session import ship_library
from kestrel.sinks.files import key_value_records, write_hadoop, write_objects, write_overwrite
from kestrel.sources.files import field_names, load, read_objects, read_sequence_file
from kestrel.sources.tables import SCHEMAS

SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def overwrite_output(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the calendar to ``path``, then the dayparts over it; only the second remains."""
    path = path or scratch_dir(spark, "overwrite")
    write_overwrite(read_table(spark, base_dir, "calendar_days"), path)
    write_overwrite(read_table(spark, base_dir, "dayparts"), path)
    return spark.read.parquet(path)


OVERWRITE_OUTPUT_SQL = "SELECT * FROM dayparts"


def daypart_key_value_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dayparts as (id, description followed by id) through a Hadoop output format."""
    ship_library(spark)
    path = scratch_dir(spark, "daypart_kv")
    records = key_value_records(read_table(spark, base_dir, "dayparts"), "daypart_id", "daypart_desc")
    write_hadoop(records, path, "key", "value", SEQUENCE_OUTPUT)
    return read_sequence_file(spark, path, "key STRING, value STRING")


DAYPART_KEY_VALUE_OUTPUT_SQL = "SELECT daypart_id AS key, daypart_desc || daypart_id AS value FROM dayparts"


def serialized_records_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dayparts saved as serialized records and loaded by a new read."""
    ship_library(spark)
    path = scratch_dir(spark, "daypart_objects")
    write_objects(read_table(spark, base_dir, "dayparts"), path)
    return read_objects(spark, path, SCHEMAS["dayparts"])


SERIALIZED_RECORDS_ROUND_TRIP_SQL = "SELECT * FROM dayparts"


def field_report(spark: SparkSession, copies: dict[str, tuple[str, dict]]) -> DataFrame:
    """``(format, field)`` for each format name and the copy stored in it.

    ``copies`` maps a format name to ``(path, options)``.  Only schemas are
    read (a CSV header or JSON inference scans the copy), and the report is a
    handful of names.
    """
    rows = []
    for fmt, (path, options) in copies.items():
        rows += [(fmt, name) for name in field_names(load(spark, fmt, path, **options))]
    return spark.createDataFrame(rows, "format STRING, field STRING")
