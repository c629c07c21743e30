"""Token counts kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a batch of changes
only adds to them: an insert counts for, a delete against, and a revised count by the
difference.  Each batch is stored once under its name; sending it again changes
nothing, also after a failure half way.  Reading sums the stored batches.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written
from kestrel.session import scratch_dir, ship_library

#: How the byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the number of tokens of its text; 0 for a null text.

    ``ranks_path``: a file of base64 tokens and ranks, read on the driver only.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("bigint")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for batch in texts:
            yield batch.map(lambda t: len(encoding.encode_ordinary(t)) if t else 0).astype("int64")

    return docs.withColumn("tokens", tokens(F.col(text)))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Sum changes to (source, lang, tokenizer, documents, tokens).

    Columns of ``changes``: change (insert, delete or revise), the group columns,
    tokens and old_tokens.  A delete takes old_tokens away, a revision adds tokens and
    takes old_tokens away; null counts are 0.  Other kinds of change raise an error.
    """
    def when(**values) -> Column:
        kind = F.col("change")
        return (F.when(kind == "insert", values["insert"]).when(kind == "delete", values["delete"])
                .when(kind == "revise", values["revise"])
                .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))))

    new, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    return changes.groupBy(*GROUP).agg(
        F.sum(when(insert=F.lit(1), delete=F.lit(-1), revise=F.lit(0))).cast("long").alias("documents"),
        F.sum(when(insert=new, delete=-old, revise=new - old)).cast("long").alias("tokens"))


def _attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that fit ``pattern`` and were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def commit_changes(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the totals in ``folder``; False if it is there already.

    A failed attempt leaves a folder without its end marker, which nobody reads.  Of two
    attempts that both end, the one whose folder sorts first counts.
    """
    spark = changes.sparkSession
    if _attempts(spark, f"{folder}/batch={batch}/attempt=*"):
        return False
    attempt = os.path.basename(scratch_dir(spark, "try"))
    signed_changes(changes).write.parquet(f"{folder}/batch={batch}/attempt={attempt}")
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each group after all committed batches; empty groups drop out."""
    first: dict[str, str] = {}
    for path in _attempts(spark, f"{folder}/batch=*/attempt=*"):
        first.setdefault(os.path.dirname(path), path)
    schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
    stored = spark.read.schema(schema).parquet(*first.values()) if first else spark.createDataFrame([], schema)
    return (stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))


def commit_copy_removal(counted: DataFrame, folder: str, batch: str) -> bool:
    """Take repeated texts out of the totals in ``folder``, as after a clean-up of the corpus.

    ``counted``: doc_id, row (different in each row), the group columns, tokens and
    content, a hash of the text.  Of equal texts the one with the smallest doc_id stays;
    rows without content stay too.  False if the batch is there already.
    """
    copied = written(counted.where("content is not null").groupBy("content")
                     .agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies"))
                     .where("copies > 1"), "copied-texts")
    repeats = counted.join(copied, "content").where("row <> first.row")
    return commit_changes(repeats.withColumns({"change": F.lit("delete"), "old_tokens": F.col("tokens")}), folder, batch)


def token_count_report(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Documents and tokens of the whole documents table by source and language.

    The first batch enters every document, as yet without tokens; the second revises each
    to its count.  Copies of a text count like any other document.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = scratch_dir(spark, "token-totals")
    docs = read_table(spark, base_dir, "documents").select(
        "source", "lang", "text", F.lit(os.path.basename(ranks_path)).alias("tokenizer"), F.lit(0).cast("long").alias("old_tokens"))
    commit_changes(docs.withColumns({"change": F.lit("insert"), "tokens": F.col("old_tokens")}), folder, "load")
    commit_changes(count_tokens(docs, ranks_path).withColumn("change", F.lit("revise")), folder, "counts")
    return token_totals(spark, folder)
