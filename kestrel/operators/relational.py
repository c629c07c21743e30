"""Projection, filtering, joins, aggregation, ranking, ordering and set operations.

Every operator is a DataFrame-to-DataFrame function that takes column names
as arguments.  Aggregations are written so Spark can combine partially on the
map side before shuffling, which also keeps a hot key from overloading a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.broadcast import broadcast_if_small
from kestrel.session import scratch_dir

# ---------------------------------------------------------------- projection


def project(df: DataFrame, columns: Sequence[str], constants: dict | None = None) -> DataFrame:
    """A column subset plus literal columns (``{name: (value, type)}`` or ``{name: value}``)."""
    extra = []
    for name, spec in (constants or {}).items():
        value, type_ = spec if isinstance(spec, tuple) else (spec, None)
        lit = F.lit(value)
        extra.append((lit.cast(type_) if type_ else lit).alias(name))
    return df.select(*[F.col(c) for c in columns], *extra)


def flatten_nested(df: DataFrame, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested fields (``{"city": "address.city"}``) to top-level columns."""
    return df.select(*keep, *[F.col(path).alias(name) for name, path in paths.items()])

# ---------------------------------------------------------------- filters


def filter_compare(df: DataFrame, col: str, op: str, value, upper=None) -> DataFrame:
    """``col <op> value`` for ``==, !=, <, <=, >, >=``, or ``between`` (inclusive)."""
    c = F.col(col)
    ops = {"==": c == value, "!=": c != value, "<": c < value, "<=": c <= value,
           ">": c > value, ">=": c >= value}
    cond = c.between(value, upper) if op == "between" else ops[op]
    return df.where(cond)


def contains_any(col: str, any_of: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in any_of:
        cond = cond | F.col(col).contains(s)
    return cond


def filter_contains(df: DataFrame, col: str, any_of: Sequence[str], negate: bool = False) -> DataFrame:
    """Rows whose ``col`` contains any substring (case-sensitive), or none with ``negate``.

    A null value contains nothing, so with ``negate`` it counts as matching none.
    """
    cond = F.coalesce(contains_any(col, any_of), F.lit(False))
    return df.where(~cond if negate else cond)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL ``LIKE``: ``%`` any run, ``_`` one character, case-sensitive, whole string."""
    return df.where(F.col(col).like(pattern))


def filter_compound(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a boolean expression is true; null (unknown) drops the row."""
    return df.where(predicate)


def filter_nested(df: DataFrame, path: str, value) -> DataFrame:
    """Rows whose nested field (``address.city``) equals ``value``; a missing
    parent or a null field never matches."""
    return df.where(F.col(path) == F.lit(value))


def drop_header_and_blanks(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line equal to ``header`` and every empty line (spaces stay)."""
    c = F.col(col)
    return lines.where((c != F.lit(header)) & (F.length(c) > 0))

# ---------------------------------------------------------------- joins


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str] | str, how: str = "inner",
            broadcast_right: bool = False) -> DataFrame:
    """Equi-join; the right side is broadcast only when asked and known to be small."""
    r = broadcast_if_small(right) if broadcast_right else right
    return left.join(r, list(keys) if not isinstance(keys, str) else keys, how)

# ---------------------------------------------------------------- aggregates


def count_rows(df: DataFrame, col: str | None = None, name: str = "n") -> DataFrame:
    return df.agg((F.count(F.col(col)) if col else F.count(F.lit(1))).alias(name))


def total(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    return df.agg(F.sum(col).alias(name))


def mean(df: DataFrame, col: str, name: str = "mean") -> DataFrame:
    return df.agg(F.avg(col).alias(name))


def min_max(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def count_distinct(df: DataFrame, col: str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(col).alias(name))


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key; null is its own group."""
    return df.groupBy(keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str] | str, col: str, name: str = "total") -> DataFrame:
    return df.groupBy(keys).agg(F.sum(col).alias(name))


def max_by_key(df: DataFrame, keys: Sequence[str] | str, col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(keys).agg(F.max(col).alias(name or f"max_{col}"))


def summarize_by(df: DataFrame, keys: Sequence[str] | str, aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(keys).agg(*aggs)


def group_size_stats(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Number of groups and the minimum, mean and maximum group size."""
    sizes = df.groupBy(keys).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.count(F.lit(1)).alias("n_groups"), F.min("n").alias("min_size"),
                     F.avg("n").alias("avg_size"), F.max("n").alias("max_size"))


def top_group_by_total(df: DataFrame, key: str, col: str, name: str = "total") -> DataFrame:
    """The group with the largest total; the smallest key wins a tie.

    A global max over (total, -key) is one partial aggregation per partition and
    a single tiny merge, instead of a sort of all groups.  Groups whose values
    are all null are skipped.
    """
    totals = df.groupBy(key).agg(F.sum(col).alias(name)).where(F.col(name).isNotNull())
    best = totals.agg(F.max(F.struct(F.col(name), (-F.col(key)).alias("neg"))).alias("b"))
    return best.select((-F.col("b.neg")).alias(key), F.col(f"b.{name}").alias(name)).where(
        F.col(key).isNotNull())


def integer_mean_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Sum, row count and their mean truncated toward zero, per key."""
    return (df.groupBy(key)
            .agg(F.sum(F.col(col).cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n_rows"))
            .withColumn("mean", F.expr("total div n_rows")))


def collect_by(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """All values of each key as a sorted list.  The list is the result, so each
    group must fit in one task's memory; ranking (:func:`rank_within`) does not."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(name or f"{col}s"))


def histogram_by(df: DataFrame, key: str, col: str, width: float = 10, bins: int = 10) -> DataFrame:
    """Per key, counts in ``bins`` bins of ``width`` from 0 (zeros included), plus
    the values outside every bin (``rejected``) and the null values (``no_price``).

    Bin ``i`` holds ``width*i <= v < width*(i+1)``, tested by comparison rather
    than division so values at a bin edge never drift into a neighbour.
    """
    v = F.col(col)
    counts = [F.count_if((v >= F.lit(width * i)) & (v < F.lit(width * (i + 1)))) for i in range(bins)]
    in_range = (v >= F.lit(0)) & (v < F.lit(width * bins))
    return df.groupBy(key).agg(F.array(*counts).alias("bins"),
                               F.count_if(v.isNotNull() & ~in_range).alias("rejected"),
                               F.count_if(v.isNull()).alias("no_price"))


def concat_ordered(df: DataFrame, keys: Sequence[str], col: str, order_by: Sequence[str],
                   sep: str = " ; ", name: str = "history") -> DataFrame:
    """Strings of each group joined in a given order, with their count."""
    order = F.struct(*[F.col(c) for c in order_by], F.col(col).alias("_v"))
    return (df.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(order)).alias("_l"), F.count(F.lit(1)).alias("n"))
            .select(*keys, F.array_join(F.transform("_l", lambda x: x["_v"]), sep).alias(name), "n"))

# ---------------------------------------------------------------- ranking


def rank_within(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[Column],
                k: int | None = None, name: str = "rank") -> DataFrame:
    """1-based position within each group under a total order (no shared ranks).

    With ``k`` Spark plans a per-partition group limit before the shuffle, so
    only the top ``k`` rows of each group travel.
    """
    w = Window.partitionBy(*([keys] if isinstance(keys, str) else keys)).orderBy(*order_by)
    out = df.withColumn(name, F.row_number().over(w))
    return out.where(F.col(name) <= k) if k is not None else out


def sorted_lists(df: DataFrame, key: str, col: str, descending: bool = False,
                 name: str | None = None) -> DataFrame:
    """One sorted list of the non-null values of ``col`` per group."""
    return df.groupBy(key).agg(
        F.sort_array(F.collect_list(col), asc=not descending).alias(name or f"{col}s"))

# ---------------------------------------------------------------- ordering


def sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Global sort (range-partitioned, so it scales past one task)."""
    return df.orderBy(*order_by)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order_by``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a single merge
    of at most ``k`` rows per partition, never a full sort.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).alias(position), "*")


def take_ordered(df: DataFrame, order_by: Sequence[Column], k: int, reverse: bool = False,
                 position: str = "position") -> DataFrame:
    """The first ``k`` rows under a caller's ordering (or its reverse), numbered."""
    order = [c.desc() if reverse else c.asc() for c in order_by]
    return top_k(df, order, k, position)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows; which ones is not defined."""
    return df.limit(n)


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Globally sort ``df`` and number the rows 1..n without a single-task window.

    The sort range-partitions the rows, so each partition holds one contiguous
    slice of the order.  Within a partition the generated id counts rows in
    order; a tiny per-partition row count, turned into running offsets,
    places each slice.  The sorted rows are written once and both steps read them,
    since a second sort may cut the slices elsewhere.  ``order_by`` must be a total
    order for positions to be stable.
    """
    path = scratch_dir(df.sparkSession, "sorted")
    (df.orderBy(*order_by).withColumn("_part", F.spark_partition_id())
     .withColumn("_local", F.monotonically_increasing_id()).write.parquet(path))
    sorted_df = df.sparkSession.read.parquet(path)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.select((F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).alias(name),
                           *[F.col(c) for c in df.columns])


# ---------------------------------------------------------------- reuse


def cached(df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` for reuse by several later queries; partitions that do not fit
    in memory spill to disk instead of being recomputed.  Call ``unpersist``
    when the reuse is over."""
    return df.persist(storage_level)

# ---------------------------------------------------------------- set operations


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


#: Rows that one task of :func:`distinct_rows` holds, and the number of partitions that Spark
#: writes to without holding their rows in memory.
DISTINCT_ROWS_PER_TASK, DIRECT_PARTITIONS = 50_000, 200


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows (nulls compare equal), for tables whose rows seldom repeat.

    Such rows are not worth combining where they are read: a small compressed file can hold
    gigabytes of them.  They are dealt out first, to more partitions the more rows there are.
    """
    rows = df.select(*columns) if columns else df
    parts = min(DIRECT_PARTITIONS, rows.count() // DISTINCT_ROWS_PER_TASK + 1)
    return rows.repartition(parts, *[F.col(f"`{c}`") for c in rows.columns]).distinct()


def merge_flagged(records: DataFrame, is_delta: Column, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Incremental load from one table: one row per key, a delta record beating any base record.

    ``is_delta`` tells the delta records from the base records, so both come from one scan.
    Among records of the same source the greatest ``order_by`` values win, then the greatest
    remaining columns.  The pick is an aggregate of ``max(struct(...))`` so Spark combines
    per partition before shuffling; a key with a third of all rows costs no more than any
    other.
    """
    values = [*order_by, *[c for c in records.columns if c != key and c not in order_by]]
    best = records.groupBy(key).agg(F.max(F.struct(is_delta.alias("_is_delta"), *values)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in values],
                       F.when(F.col("_best._is_delta"), "delta").otherwise("base").alias("source"))


def merge_delta(base: DataFrame, delta: DataFrame, key: str,
                order_by: Sequence[str] = ()) -> DataFrame:
    """:func:`merge_flagged` for base and delta records that come as two tables."""
    tagged = union_all(base.withColumn("_from_delta", F.lit(False)), delta.withColumn("_from_delta", F.lit(True)))
    return merge_flagged(tagged, F.col("_from_delta"), key, order_by).drop("_from_delta")
