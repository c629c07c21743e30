"""Secret scan: find credentials in texts and tell live ones from copied examples.

A credential that many owners publish is an example from some manual; one that
occurs with a single owner may be live.  The scan finds candidates in every
text, counts the distinct repositories and owners of each value over the whole
corpus, and joins the counts back to the places where the value stands.

Values are compared by their SHA-256; no table written here holds one in clear.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import KEY, let, read_table, with_key, written
from kestrel.operators.broadcast import broadcast_if_small

#: kind: (pattern, group that holds the value, least length of the value).
#: The first three are always reported; ``opaque`` strings only where they look live.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
    "opaque": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+", 0, 24),
}
#: An opaque value has a digit, a capital and a small letter; a long word has not.
MIXED = r"^(?=.*[0-9])(?=.*[A-Z]).*[a-z]"
#: Words of which one stands in every ``assign`` match.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = tuple(PATTERNS)
HITS = "array<struct<kind:int,gap:bigint,length:bigint,valid:boolean,value:string,variety:int>>"
ALWAYS = 3


def _hits(text: Column, kind: str) -> Column:
    """The matches of ``kind`` in order: length of the text since the match before,
    length of the match, whether the value is long enough, its hash and its variety."""
    pattern, group, least = PATTERNS[kind]

    def parts(t: Column) -> Column:
        return F.arrays_zip(
            F.split(t, pattern, -1).alias("gap"),
            F.regexp_extract_all(t, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(t, F.lit(pattern), F.lit(group)).alias("value"))

    def hit(x: Column) -> Column:
        mixed = x["value"].rlike(MIXED) if kind == "opaque" else F.lit(True)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["match"]).cast("long").alias("length"),
            ((F.length(x["value"]) >= least) & mixed).alias("valid"),
            F.sha2(x["value"], 256).alias("value"),
            F.size(F.array_distinct(F.split(x["value"], ""))).alias("variety"))

    # Few texts hold a match: the others are searched once and never taken apart.
    searched = text.rlike(pattern)
    if kind == "assign":
        small = let(F.lower(text), lambda t: reduce(or_, [t.contains(w) for w in ASSIGNED]))
        searched = small & searched
    found = let(F.when(searched, text), parts)
    return F.coalesce(F.transform(F.filter(found, lambda x: x["match"].isNotNull()), hit), F.array().cast(HITS))


def scan_secrets(docs: DataFrame, text: str = "text", owner: str = "source",
                 repository: Sequence[str] = ("source", "lang"), keep: Sequence[str] = ("doc_id",),
                 example_owners: int = 3, least_variety: int = 10) -> DataFrame:
    """Return the columns ``keep`` of every row, with its credentials in ``found``.

    ``found`` is an array of (start, kind, end, since, owners, repositories, live),
    sorted by start and kind: code points, end exclusive; ``since`` is the largest
    end before, so that a caller can cut the texts between.  ``live`` means that
    fewer than ``example_owners`` owners publish the value and that it has at least
    ``least_variety`` different characters.  Strings of no known form (``opaque``)
    are reported only where they are live and outside every other credential.

    Null texts are empty; a null owner or repository counts as one more owner or
    repository.  Repeated rows each get their result.  Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*keep).alias("kept"),
        F.coalesce(F.sha2(F.col(owner).cast("string"), 256), F.lit("")).alias("owner"),
        F.to_json(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(repository)])).alias("repository"),
        F.concat(*[_hits(body, kind) for kind in KINDS]).alias("hits")), "secret-hits")

    hits = rows.select("row", "owner", "repository", F.posexplode("hits").alias("at", "hit")) \
        .select("row", "owner", "repository", "at", "hit.*")
    # Counting in steps keeps a value that everybody copies out of any single task.
    spread = (hits.where("valid").groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
              .where("repositories > 1"))
    spread = broadcast_if_small(written(spread, "secret-spread"))

    earlier = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = (hits.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(earlier))
              .withColumn("start", F.col("end") - F.col("length"))
              .where("valid")
              .join(spread, "value", "left")
              .select("row", "kind", "start", "end",
                      F.coalesce("owners", F.lit(1)).alias("owners"),
                      F.coalesce("repositories", F.lit(1)).alias("repositories"), "variety")
              .withColumn("live", (F.col("owners") < example_owners) & (F.col("variety") >= least_variety)))
    known = F.col("kind") < ALWAYS
    order = Window.partitionBy("row").orderBy("start", "kind")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    placed = (placed
              .withColumn("known_end", F.coalesce(F.max(F.when(known, F.col("end"))).over(before), F.lit(0)))
              .withColumn("known_start", F.min(F.when(known, F.col("start"))).over(after))
              .where(known | (F.col("live") & (F.col("known_end") <= F.col("start"))
                              & (F.col("known_start").isNull() | (F.col("known_start") >= F.col("end")))))
              .withColumn("since", F.coalesce(F.max("end").over(before), F.lit(0))))
    per_row = placed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "since", "owners", "repositories", "live"))).alias("found"))
    nothing = F.expr("filter(found, x -> false)")
    return (rows.select("row", "kept").join(per_row, "row", "left")
            .select("kept.*", F.coalesce("found", nothing, F.from_json(
                F.lit("[]"), per_row.schema["found"].dataType)).alias("found")))


def _listed(found: Column) -> Column:
    """``kind:start:end`` of each place, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def _is_kind(kind: int):
    return lambda x: x["kind"] == kind


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials of each document: how many of each kind, where they stand, and how
    many are live-looking or copied by many owners."""
    found = F.col("found")

    def count(condition) -> Column:
        return F.size(F.filter(found, condition)).cast("long")

    return scan_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        *[count(_is_kind(i)).alias(f"n_{KINDS[i]}") for i in range(ALWAYS)],
        F.sha2(_listed(F.filter(found, lambda x: x["kind"] < ALWAYS)), 256).alias("base_sha256"),
        _listed(found).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"),
        count(lambda x: ~x["live"]).alias("n_examples"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>", **options) -> DataFrame:
    """The rows of ``docs`` with each credential that the scan reports replaced by ``mask``.

    Overlapping credentials become one mask.  Rows without any stay as they are.
    """
    keyed = with_key(docs)
    found = written(scan_secrets(keyed, text=text, keep=KEY, **options).where(F.size("found") > 0)
                    .withColumnRenamed("found", "_found").dropDuplicates(KEY), "secrets")
    body, places = F.col(f"`{text}`"), F.col("_found")
    parts = F.transform(places, lambda x: F.when(x["start"] >= x["since"], F.concat(
        F.substring(body, x["since"].cast("int") + 1, (x["start"] - x["since"]).cast("int")), F.lit(mask)))
        .otherwise(""))
    end = F.array_max(F.transform(places, lambda x: x["end"])).cast("int")
    masked = F.concat(F.array_join(parts, ""), F.substring(body, end + 1, F.length(body)))
    return (keyed.join(broadcast_if_small(found), list(KEY), "left")
            .withColumn(text, F.when(places.isNotNull(), masked).otherwise(body)).select(docs.columns))
