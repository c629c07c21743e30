"""Events in order of time: versions of a value, and visits split by pauses.

Both look at neighbouring events of one key.  A window over the whole key would sort all
its events in one task, so the work is done in short stretches of time first, and only a
row or two per stretch is compared along the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_versions(records: DataFrame, key: str, at: str, order_by: Sequence[str], values: Sequence[str],
                   stretch_s: int = 3600) -> DataFrame:
    """Every version of ``values`` per ``key``, numbered, with the time it was valid.

    A record opens a version when its values differ from those of the key's record before
    it, in order of ``at`` and then ``order_by``; the first record always does.  Nulls are
    values like any other.  ``valid_to`` is the ``valid_from`` of the next version, null
    for the last one.  Records that are equal in all these columns change nothing.

    Records that repeat the one before them are dropped within stretches of ``stretch_s``
    seconds, so one task sorts one stretch of a key at most.
    """
    order = [at, *[c for c in order_by if c != at]]
    order += [c for c in values if c not in order]
    in_stretch = Window.partitionBy(key, "_stretch").orderBy(*order)
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(in_stretch))
    changes = (records.select(key, *order, F.floor(F.unix_seconds(at) / stretch_s).alias("_stretch"))
               .withColumn("_same", same).where(~F.col("_same"))
               .withColumn("_nth", F.row_number().over(in_stretch))
               .withColumn("_next", F.lead(at).over(in_stretch)))

    # The first record of a stretch opens a version only if the stretch before ended differently.
    stretches = changes.groupBy(key, "_stretch").agg(
        F.min(F.struct(*order, "_next")).alias("_first"), F.max(F.struct(*order)).alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    along, back = (Window.partitionBy(key).orderBy(o) for o in (F.col("_stretch"), F.col("_stretch").desc()))
    first, last = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in values]) for side in ("_first", "_last"))
    earlier = (Window.unboundedPreceding, -1)
    stretches = (stretches.withColumn("_repeats", first.eqNullSafe(F.lag(last).over(along)).cast("int"))
                 .withColumn("_before", F.coalesce(F.sum(F.col("_n") - F.col("_repeats")).over(along.rowsBetween(*earlier)),
                                                   F.lit(0)))
                 .withColumn("_opens", F.when(F.col("_repeats") == 0, F.col(f"_first.{at}")).otherwise(F.col("_first._next")))
                 .withColumn("_later", F.last("_opens", ignorenulls=True).over(back.rowsBetween(*earlier)))
                 .select(key, "_stretch", "_repeats", "_before", "_later"))
    return (changes.join(stretches, [key, "_stretch"]).where(F.col("_nth") > F.col("_repeats"))
            .select(key, (F.col("_before") + F.col("_nth") - F.col("_repeats")).cast("bigint").alias("version"),
                    *values, F.col(at).alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to")))


def visits(events: DataFrame, key: str, at: str, order_by: Sequence[str], value: str, pause_s: int) -> DataFrame:
    """Events of a key grouped into visits: a pause of more than ``pause_s`` seconds ends one.

    Returns ``key, visit_start, visit_end, n_events, first_value, last_value``, where first
    and last go by ``at`` and then ``order_by``.

    Events in the same stretch of ``pause_s`` seconds always share a visit, so they are
    aggregated first, before the shuffle; what is left of a key is one row per stretch.
    """
    event = F.struct(at, *order_by, value)
    pause = pause_s * 1_000_000
    stretches = events.groupBy(key, F.floor(F.unix_micros(at) / pause).alias("_stretch")).agg(
        F.min(event).alias("_first"), F.max(event).alias("_last"), F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy(key).orderBy("_stretch")
    silence = F.unix_micros(f"_first.{at}") - F.lag(F.unix_micros(f"_last.{at}")).over(along)
    return (stretches.withColumn("_new", F.coalesce((silence > pause).cast("int"), F.lit(0)))
            .withColumn("_visit", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "_visit")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("n_events"))
            .select(key, F.col(f"_first.{at}").alias("visit_start"), F.col(f"_last.{at}").alias("visit_end"), "n_events",
                    F.col(f"_first.{value}").alias("first_value"), F.col(f"_last.{value}").alias("last_value")))
