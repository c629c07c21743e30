"""File readers: text, whole files, delimited text, CSV, JSON, Parquet and Hadoop formats."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions.parsing import split_fields, strip_one_trailing
from kestrel.session import ship_library

CORRUPT = "_corrupt_record"


def read_text(spark: SparkSession, paths: str | Sequence[str],
              line_sep: str | None = None) -> DataFrame:
    """One row (``value``) per line of the given files or folders."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(paths if isinstance(paths, str) else list(paths))


def read_whole_files(spark: SparkSession, path: str | Sequence[str],
                     recursive: bool = False) -> DataFrame:
    """One ``(file_path, content)`` row per file; each file is read by one task.

    ``recursive`` reads every file below the given folders.
    """
    paths = path if isinstance(path, str) else list(path)
    return (spark.read.option("recursiveFileLookup", recursive).text(paths, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("content")))


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def encoded_name(path: str | None) -> str:
    """A file name that tells ``path``; :func:`decoded_name` gives it back."""
    return "none" if path is None else "=" + re.sub(r'[\x00-\x1f\x7f%/\\:*?"<>|{}\[\]^]', lambda m: f"%{ord(m[0]):02X}", path)


def decoded_name(name: str) -> str | None:
    return unquote(name[1:]) if name.startswith("=") else None


def read_named_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_path, content)`` rows of files written by :func:`kestrel.sinks.files.write_named_files`,
    each read whole, under the names that they were written with.

    Only the folders are listed here; each task lists and reads the files of its own.
    """
    ship_library(spark)
    filesystem, base = open_location(root)
    folders = [(f.base_name,) for f in filesystem.get_file_info(fs.FileSelector(base)) if f.type == fs.FileType.Directory]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_location(root)
        for folder in (x for batch in batches for x in batch.column(0).to_pylist()):
            files = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}"))
            for some in (files[i:i + 100] for i in range(0, len(files), 100)):
                texts = []
                for file in some:
                    with filesystem.open_input_stream(file.path) as stream:
                        texts.append(stream.read().decode("utf-8").removesuffix("\n"))
                yield pa.RecordBatch.from_arrays([pa.array([decoded_name(f.base_name) for f in some], pa.string()),
                                                  pa.array(texts, pa.string())], names=["file_path", "content"])

    return (spark.createDataFrame(folders, "folder STRING").repartition(max(1, len(folders)))
            .mapInArrow(read, "file_path STRING, content STRING"))


def parse_delimited(lines: DataFrame, schema: StructType, sep: str = ",",
                    col: str = "value", strip_trailing: bool = True) -> DataFrame:
    """Split unquoted delimited lines into typed columns.

    One trailing separator is removed first.  A line with exactly as many fields
    as the schema becomes a row; any other count is corrupt and lands, with the
    line itself, in ``_corrupt_record`` (the typed columns are then null).  An
    empty field is the empty string in text columns and null in typed ones;
    text that does not parse as the column's type is null.
    """
    line = F.col(col)
    if strip_trailing:
        line = strip_one_trailing(line, sep)
    parts = split_fields(line, sep)
    n = len(schema.fields)
    good = F.size(parts) == F.lit(n)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        typed = raw if field.dataType.simpleString() == "string" else raw.try_cast(field.dataType)
        cols.append(F.when(good, typed).alias(field.name))
    cols.append(F.when(~good, F.col(col)).alias(CORRUPT))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: StructType,
                   sep: str = ",") -> DataFrame:
    """Read unquoted delimited text under ``schema`` (see :func:`parse_delimited`)."""
    return parse_delimited(read_text(spark, path), schema, sep)


def read_csv(spark: SparkSession, path: str | Sequence[str], header: bool = True,
             schema: StructType | str | None = None, infer: bool = False,
             sep: str = ",", **options) -> DataFrame:
    """CSV with an explicit header choice.  Without a schema every column is text
    unless ``infer`` is set, which costs an extra pass over the data."""
    reader = spark.read.option("header", header).option("sep", sep).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_tsv_multi(spark: SparkSession, paths: Sequence[str], schema: StructType | str,
                   header: bool = False) -> DataFrame:
    """Tab-separated files from several folders under one fixed schema."""
    return read_csv(spark, list(paths), header=header, schema=schema, sep="\t")


def parse_quoted(df: DataFrame, col: str, schema: str, sep: str = "|",
                 quote: str = '"') -> DataFrame:
    """Quote-aware parsing of a delimited text column into a struct column ``parsed``.

    A separator inside quotes is literal; a doubled quote inside quotes is one
    quote.  Missing trailing fields are null.
    """
    return df.withColumn("parsed", F.from_csv(F.col(col), schema,
                                              {"sep": sep, "quote": quote, "escape": quote,
                                               "mode": "PERMISSIVE"}))


def read_json_lines(spark: SparkSession, path: str | Sequence[str],
                    schema: StructType | str | None = None, **options) -> DataFrame:
    """One JSON object per line; the schema is inferred unless given."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def read_json_documents(spark: SparkSession, path: str | Sequence[str],
                        schema: StructType | str | None = None) -> DataFrame:
    """One multi-line JSON document per file."""
    return read_json_lines(spark, path, schema, multiLine=True)


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else list(path)))


def load(spark: SparkSession, fmt: str, path: str, schema: StructType | str | None = None,
         **options) -> DataFrame:
    """Load with a format chosen at run time (``parquet``, ``json``, ``csv``, ...)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def field_names(df: DataFrame) -> list[str]:
    """The field names a loaded table reports (schema only; no data is read)."""
    return list(df.schema.names)


def read_sequence_file(spark: SparkSession, path: str | Sequence[str],
                       schema: str = "key STRING, value STRING",
                       min_partitions: int | None = None) -> DataFrame:
    """(key, value) rows of Hadoop SequenceFiles under a caller-given schema.

    SequenceFiles have no DataFrame source, so this is one of the few RDD scans.
    """
    paths = path if isinstance(path, str) else ",".join(path)
    if not paths:
        return spark.createDataFrame([], schema)
    rdd = spark.sparkContext.sequenceFile(paths, minSplits=min_partitions)
    return spark.createDataFrame(rdd, schema)


def read_objects(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Records saved by :func:`kestrel.sinks.files.write_objects`."""
    return spark.createDataFrame(spark.sparkContext.pickleFile(path), schema)


def from_rows(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """A small literal table (a lookup list, a stop list)."""
    return spark.createDataFrame(list(rows), schema)


def sql_on_file(spark: SparkSession, fmt: str, path: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """SQL directly on a file path: ``SELECT ... FROM fmt.`path```."""
    cols = ", ".join(columns)
    return spark.sql(f"SELECT {cols} FROM {fmt}.`{path}`")
