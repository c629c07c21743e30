"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes (spark, docs, base_dir) and returns a table; all but the last return
the columns of ``documents``.  ``run`` writes every stage as Parquet and gives it to the
next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.mixing import mixed_documents
from kestrel.llm.near_duplicates import drop_near_duplicates
from kestrel.llm.pieces import encode_pieces
from kestrel.llm.quality import judge_quality
from kestrel.llm.secrets import mask_secrets
from kestrel.llm.tables import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs.select("doc_id", "text", "lang", "source", "n_chars")).where("kept") \
        .select("doc_id", "text", "lang", "source", "n_chars")


def different_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without their credentials."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def balanced_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents, or stretches of long ones, as often as the mix of sources takes them."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of each text, with the model in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("secrets", masked_documents),
    ("source mix", balanced_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
