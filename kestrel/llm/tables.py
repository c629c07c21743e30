"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_dir

#: A word is a run of characters other than space, tab, newline, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    row numbers given with ``monotonically_increasing_id`` stay as they are.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; no words for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


#: Names of the columns that ``with_key`` adds.
KEY = ("_key_a", "_key_b")


def with_key(df: DataFrame) -> DataFrame:
    """``df`` with a 128-bit hash of each row, to find the row again in another scan.

    Only rows that are equal in every column have the same key.  The operators work on
    keys and small columns, so long texts are not copied to intermediate tables.
    """
    filled = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\u0000")) for c in df.columns]
    return df.withColumns({name: F.xxhash64(F.lit(i), *filled) for i, name in enumerate(KEY)})
