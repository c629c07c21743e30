"""Escape hatches for caller-supplied Python: scalar functions, two-phase
aggregates, row expanders, per-partition and per-group functions.

All of them move data between the JVM and Python in Arrow batches (pandas),
never a row at a time across the boundary.  Prefer built-in expressions when
they can say the same thing; these exist for logic they cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ship_library


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                    return_type: str) -> Callable:
    """Register a vectorised (pandas) function under ``name`` for SQL."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def merge_by_size(parts: Iterator[pd.DataFrame], merge: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame | None:
    """Merge partial results, each only with others of a similar size.

    A new part is merged once it has grown to half the size of the one before it, so a row
    takes part in a number of merges that grows with the logarithm of the parts, and all
    parts held at a time are at most twice the largest.  None if no part has rows.
    """
    held: list[pd.DataFrame] = []
    for part in parts:
        if len(part):
            held.append(part)
        while len(held) > 1 and len(held[-2]) < 2 * len(held[-1]):
            held[-2:] = [merge(pd.concat(held[-2:], ignore_index=True))]
    return merge(pd.concat(held, ignore_index=True)) if held else None


def aggregate_with(df: DataFrame, key: str, seq_op: Callable[[pd.DataFrame], pd.DataFrame],
                   comb_op: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str) -> DataFrame:
    """A caller's two-phase aggregate.

    ``seq_op`` turns a batch of input rows into partial rows (one per key);
    ``comb_op`` merges partial rows of the same key(s) into one.  Partials are
    built and merged inside each partition first, so at most one partial per
    key and partition crosses the shuffle, however hot the key.
    """
    ship_library(df.sparkSession)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged = merge_by_size(map(seq_op, batches), comb_op)
        if merged is not None:
            yield merged

    return (df.mapInPandas(partials, partial_schema)
            .groupBy(key).applyInPandas(comb_op, partial_schema))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps a batch to its output rows."""
    ship_library(df.sparkSession)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = fn(b)
            if len(out):
                yield out

    return df.mapInPandas(expand, schema)


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Run ``fn`` over each partition's batches with a state ``setup`` builds once
    per partition (a parser, a connection, a model)."""
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(setup(), batches)

    return df.mapInPandas(run, schema)


def map_groups(df: DataFrame, keys: Sequence[str] | str, fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Run ``fn`` over each whole group.  The group must fit in one task's
    memory; use it for bounded groups only."""
    ship_library(df.sparkSession)
    return df.groupBy(keys).applyInPandas(fn, schema)
