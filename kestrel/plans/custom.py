"""Jobs written with caller-supplied functions; each agrees with a built-in twin."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.udfs import aggregate_with, flat_map, map_groups, map_partitions
from kestrel.plans.common import read_table
from kestrel.plans.feed import TOKENIZE_POSTS_SQL
from kestrel.plans.products import CATEGORY_PRICE_HISTOGRAM_SQL
from kestrel.plans.retail import INTEGER_MEAN_QUANTITY_BY_PRODUCT_SQL


# ------------------------------------------------------------------ two-phase mean

def quantity_partials(batch: pd.DataFrame) -> pd.DataFrame:
    """Per-partition step: (sum, count) of quantity per product."""
    g = batch.groupby("product_id", sort=False)["quantity"]
    return pd.DataFrame({"total": g.sum().astype("int64"), "n": g.size().astype("int64")}).reset_index()


def merge_partials(partials: pd.DataFrame) -> pd.DataFrame:
    """Merge step: add up (sum, count) per product."""
    g = partials.groupby("product_id", sort=False)
    return pd.DataFrame({"total": g["total"].sum().astype("int64"),
                         "n": g["n"].sum().astype("int64")}).reset_index()


def custom_two_phase_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated mean quantity per product from a two-phase Python aggregate."""
    items = read_table(spark, base_dir, "order_items").select("product_id", "quantity")
    sums = aggregate_with(items, "product_id", quantity_partials, merge_partials,
                          "product_id BIGINT, total BIGINT, n BIGINT")
    return sums.select("product_id", F.col("total").alias("total_quantity"),
                       F.col("n").alias("n_rows"), F.expr("total div n").alias("mean_quantity"))


# ------------------------------------------------------------------ tokenizer

def post_tokens(batch: pd.DataFrame) -> pd.DataFrame:
    """Tokens of each post: trailing spaces removed, split on single spaces."""
    rows = []
    for topic, part, offset, value in zip(batch["topic"], batch["partition_id"],
                                          batch["msg_offset"], batch["value"]):
        text = (value or "").rstrip(" ")
        if not text:
            continue
        for i, token in enumerate(text.split(" "), start=1):
            rows.append((topic, part, offset, i, token))
    return pd.DataFrame(rows, columns=["topic", "partition_id", "msg_offset", "position", "token"])


def custom_tokenizer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post tokens produced by a Python function, one row per token."""
    posts = (read_table(spark, base_dir, "feed_messages").where(F.col("topic") == "posts")
             .select("topic", "partition_id", "msg_offset", "value"))
    return flat_map(posts, post_tokens,
                    "topic STRING, partition_id INT, msg_offset BIGINT, position INT, token STRING")


# ------------------------------------------------------------------ partition extremes

class SubtotalRange:
    """Per-partition state: the running minimum and maximum subtotal."""

    def __init__(self):
        self.lo = None
        self.hi = None

    def add(self, values: pd.Series) -> None:
        values = values.dropna()
        if len(values):
            lo, hi = values.min(), values.max()
            self.lo = lo if self.lo is None or lo < self.lo else self.lo
            self.hi = hi if self.hi is None or hi > self.hi else self.hi


def subtotal_extremes(state: SubtotalRange, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        state.add(b["subtotal"])
    if state.lo is not None:
        yield pd.DataFrame({"lo": [state.lo], "hi": [state.hi]})


def custom_partition_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest subtotal from a per-partition Python function."""
    items = read_table(spark, base_dir, "order_items").select("subtotal")
    per_partition = map_partitions(items, SubtotalRange, subtotal_extremes,
                                   "lo DECIMAL(18,2), hi DECIMAL(18,2)")
    return per_partition.agg(F.min("lo").alias("min_subtotal"), F.max("hi").alias("max_subtotal"))


# ------------------------------------------------------------------ group histogram

def price_histogram(group: pd.DataFrame) -> pd.DataFrame:
    """Ten bins of width 10 from 0, values outside them, and missing prices."""
    prices = group["price"]
    known = prices.dropna()
    bins = [int(((known >= 10 * i) & (known < 10 * (i + 1))).sum()) for i in range(10)]
    rejected = int(((known < 0) | (known >= 100)).sum())
    return pd.DataFrame({"category_id": [group["category_id"].iloc[0]], "bins": [bins],
                         "rejected": [rejected], "no_price": [int(prices.isna().sum())]})


def custom_group_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price histogram computed by a Python function over each whole category."""
    products = read_table(spark, base_dir, "products").select("category_id", "price")
    return map_groups(products, "category_id", price_histogram,
                      "category_id INT, bins ARRAY<BIGINT>, rejected BIGINT, no_price BIGINT")


# ------------------------------------------------------------------ the same results in SQL

CUSTOM_TWO_PHASE_MEAN_SQL = INTEGER_MEAN_QUANTITY_BY_PRODUCT_SQL
CUSTOM_TOKENIZER_SQL = TOKENIZE_POSTS_SQL
CUSTOM_PARTITION_EXTREMES_SQL = "SELECT MIN(subtotal) AS min_subtotal, MAX(subtotal) AS max_subtotal FROM order_items"
CUSTOM_GROUP_HISTOGRAM_SQL = CATEGORY_PRICE_HISTOGRAM_SQL
