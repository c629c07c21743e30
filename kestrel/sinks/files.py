"""File sinks.  Every writer takes its target path from the caller."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.dates import utc_datetime_text
from kestrel.session import ship_library
from kestrel.sources.files import encoded_name, open_location

SNAPSHOT_STAMP = "%d-%m-%Y-%H-%M-%S"  # dd-MM-yyyy-HH-mm-ss


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text lines."""
    if len(df.columns) != 1:
        raise ValueError("write_text takes exactly one string column; format rows first")
    df.write.mode(mode).text(path)


#: Files that one task writes, and one folder holds.
FILES_PER_FOLDER = 1000


def write_named_files(df: DataFrame, root: str, path: str = "file_path", content: str = "content") -> None:
    """Write each row's text to a file of its own below ``root``, named for the row.

    Tasks write their files straight to numbered folders, so nothing is listed or moved for
    each file afterwards, and a retried task replaces its own files.  ``root`` may be any
    file system URI that Arrow can open.  The file name is the row's ``path``, encoded;
    ``read_named_files`` gives it back.  Every file ends with a line break.  Paths must
    differ, and rows that share one are lines of one file.
    """
    named = df.select(F.col(path).cast("string").alias("file_path"), F.col(content).alias("content"))
    folders = named.count() // FILES_PER_FOLDER + 1
    ship_library(df.sparkSession)

    def write(rows: Iterable) -> None:
        filesystem, base = open_location(root)
        folder = f"{base}/{TaskContext.get().partitionId():05d}"
        filesystem.create_dir(folder, recursive=True)
        for name, lines in itertools.groupby(rows, key=lambda r: r[0]):
            with filesystem.open_output_stream(f"{folder}/{encoded_name(name)}") as out:
                for line in lines:
                    out.write(((line[1] or "") + "\n").encode("utf-8"))

    write_partitions(named.repartition(folders, "file_path").sortWithinPartitions("file_path", "content"), write)


def tuple_lines(df: DataFrame, columns: Iterable[str], name: str = "value") -> DataFrame:
    """Render rows as ``(a,b,...)`` text lines, the way a pair prints."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")")).alias(name))


def write_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",",
              mode: str = "errorifexists", **options) -> None:
    """CSV with an explicit header choice; text is written as stored, with its
    leading and trailing spaces."""
    opts = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **options}
    df.write.mode(mode).options(header=header, sep=sep, **opts).csv(path)


def csv_to_parquet(spark, src: str, dst: str, schema, header: bool = True, **options) -> None:
    """Convert CSV to Parquet; fails if ``dst`` exists and leaves it untouched."""
    df = spark.read.options(header=header, **options).schema(schema).csv(src)
    df.write.mode("errorifexists").parquet(dst)


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace whatever an earlier run left at ``path``."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def snapshot_path(base: str, as_of: dt.datetime) -> str:
    """``base/<dd-MM-yyyy-HH-mm-ss>`` of ``as_of`` in UTC (naive times are UTC)."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return os.path.join(base, as_of.strftime(SNAPSHOT_STAMP))


def write_snapshot(df: DataFrame, base: str, as_of: dt.datetime, fmt: str = "parquet",
                   files: int = 1, **options) -> str:
    """Write ``df`` into a folder stamped with ``as_of`` as exactly ``files`` files.

    Rows are spread round-robin over ``files`` tasks, so each file holds about
    the same number of rows.  Spark writes no file for a task without rows, so
    files without rows are added until there are ``files``.
    """
    path = snapshot_path(base, as_of)
    out = df.repartition(files)  # a shuffle keeps the upstream stage parallel
    out.write.mode("errorifexists").format(fmt).options(**options).save(path)
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    written = sum(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(folder))
    for _ in range(files - written):
        df.limit(0).coalesce(1).write.mode("append").format(fmt).options(**options).save(path)
    return path


def write_sequence_file(df: DataFrame, path: str, key: str | None, value: str) -> list[str]:
    """Write Hadoop SequenceFiles of Text values; returns the folders written.

    Without ``key`` every record has a null key.  With ``key`` the records with a
    text key go to ``path/text_keys``; a SequenceFile holds one key class, so
    records whose key is null go to ``path/null_keys``.  Read both back with
    :func:`kestrel.sources.files.read_sequence_file`.
    """
    rdd = df.select(value).rdd if key is None else df.select(key, value).rdd
    if key is None:
        parts = [(path, rdd.map(lambda r: (None, r[0])))]
    else:
        parts = [(os.path.join(path, "text_keys"),
                  rdd.filter(lambda r: r[0] is not None).map(lambda r: (r[0], r[1]))),
                 (os.path.join(path, "null_keys"),
                  rdd.filter(lambda r: r[0] is None).map(lambda r: (None, r[1])))]
    written = []
    for folder, pairs in parts:
        # the writer takes its Writable classes from the first record, so an
        # empty set of records is skipped rather than written
        if not pairs.isEmpty():
            pairs.saveAsSequenceFile(folder)
            written.append(folder)
    return written


def write_hadoop(df: DataFrame, path: str, key: str, value: str,
                 output_format: str = "org.apache.hadoop.mapreduce.lib.output.TextOutputFormat") -> None:
    """(key, value) records through a chosen Hadoop output format."""
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(path, output_format,
                                 keyClass="org.apache.hadoop.io.Text",
                                 valueClass="org.apache.hadoop.io.Text")


def key_value_records(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Records ``(field 0, field 1 followed by field 0)`` with no separator."""
    return df.select(F.col(key_col).alias("key"),
                     F.concat(F.col(value_col), F.col(key_col)).alias("value"))


def write_objects(df: DataFrame, path: str) -> None:
    """Serialized records for a later job (pickled rows, batch-serialized)."""
    df.rdd.map(tuple).saveAsPickleFile(path)


def write_partitions(df: DataFrame, writer: Callable[[Iterable], None]) -> None:
    """Hand each partition's rows to ``writer`` once, on the executors."""
    df.foreachPartition(writer)


def append_table(df: DataFrame, name: str, fmt: str = "parquet",
                 location: str | None = None) -> None:
    """Append to a catalog table, creating it on first use."""
    writer = df.write.mode("append").format(fmt)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def delimited_lines(df: DataFrame, sep: str = "|", null: str = "NULL",
                    name: str = "line") -> DataFrame:
    """Each row as one unquoted line of its columns, nulls written as ``null``.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    cols = []
    for field in df.schema.fields:
        c = field.name
        is_time = field.dataType.typeName() == "timestamp"
        v = utc_datetime_text(c) if is_time else F.col(c).cast("string")
        cols.append(F.coalesce(v, F.lit(null)))
    return df.select(F.concat_ws(sep, *cols).alias(name))


def export_delimited(df: DataFrame, path: str, sep: str = "|", null: str = "NULL",
                     mode: str = "errorifexists") -> None:
    """A result as separated text, one line per row, with a null token and no quoting."""
    delimited_lines(df, sep, null).write.mode(mode).text(path)
