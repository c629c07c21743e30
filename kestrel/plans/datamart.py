"""Point-of-sale datamart: offer sales at listed stores, enriched and defaulted.

The fact table arrives as all-text columns.  Numbers are parsed with
``try_cast`` so empty or malformed text becomes null instead of failing the
job, and measures are then defaulted to zero.  The three dimensions are fixed
in size; they are broadcast after a size check, so the fact is never shuffled
for the joins and a hot store (one tenth of all lines) costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import as_decimal, as_integer
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.operators.layout import partition_by_hash
from kestrel.operators.relational import distinct_rows, rank_within
from kestrel.plans.common import read_table, write_and_read_back
from kestrel.sources.files import read_csv, read_tsv_multi
from kestrel.sources.tables import SCHEMAS

US_TERRITORY = 840
PASS_THROUGH = ["territory_code", "order_key", "location_id", "business_date", "daypart_id",
                "store_code", "txn_start_ts", "area_type", "delivery_method"]
ID_COLUMNS = ["item_qty", "order_seconds", "digital_offer_id", "customer_ref", "offer_id"]


def fill_measures(fact: DataFrame) -> DataFrame:
    """Typed measures with zero defaults.

    ``gross_amount`` is ``coalesce(net + tax, 0)``: a null tax gives a gross of
    0 even when the net is present.
    """
    net = as_decimal("net_amount")
    tax = as_decimal("tax_amount")
    zero = F.lit(0).cast("decimal(18,2)")
    cols = {
        "net_amount": F.coalesce(net, zero),
        "tax_amount": F.coalesce(tax, zero),
        "gross_amount": F.coalesce((net + tax).cast("decimal(18,2)"), zero),
    }
    for c in ID_COLUMNS:
        cols[c] = F.coalesce(as_integer(c), F.lit(0).cast("bigint"))
    return fact.withColumns(cols)


def store_matches(fact: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines of stores on the include list: equal territory text and equal store
    number, so zero padding does not matter.  A store listed twice yields its
    lines twice; effective dates are not applied."""
    listed = offers.select(F.col("territory_code").alias("_terr"), "store_id", "eff_start", "eff_end",
                           as_integer("store_id").alias("_store_no"))
    lines = fact.withColumn("_store_no", as_integer("store_code"))
    joined = lines.join(broadcast_if_small(listed),
                        (lines["territory_code"] == listed["_terr"]) &
                        (lines["_store_no"] == listed["_store_no"]))
    return joined.drop("_terr", "_store_no")


def join_include_list(fact: DataFrame, offers: DataFrame) -> DataFrame:
    """Inner join of the fact to the store include list (see :func:`store_matches`)."""
    return store_matches(fact, offers)


def enrich_dimensions(fact: DataFrame, dayparts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left joins that add ``daypart_desc`` and ``weekday_name``."""
    dp = broadcast_if_small(dayparts.select("daypart_id", "daypart_desc"))
    cal = broadcast_if_small(calendar.select(F.col("cal_date").alias("business_date"), "weekday_name"))
    return fact.join(dp, "daypart_id", "left").join(cal, "business_date", "left")


def offer_datamart_of(fact: DataFrame, offers: DataFrame, dayparts: DataFrame,
                      calendar: DataFrame) -> DataFrame:
    """First lines of digital-offer sales at listed US stores, enriched and defaulted."""
    sales = fact.where(
        (as_integer("territory_code", "int") == US_TERRITORY)
        & (as_integer("line_seq", "int") == 1)
        & (as_integer("offer_applied", "int") == 1)
        & (F.col("event_type") == F.lit("TRX_Sale")))
    listed = join_include_list(sales.select(*PASS_THROUGH, "net_amount", "tax_amount", *ID_COLUMNS),
                           offers)
    enriched = fill_measures(enrich_dimensions(listed, dayparts, calendar))
    return enriched.select(*PASS_THROUGH, "weekday_name", "daypart_desc", "net_amount",
                           "gross_amount", *ID_COLUMNS,
                           F.lit(US_TERRITORY).cast("int").alias("country_code"))


def _dims(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "store_offers"), read_table(spark, base_dir, "dayparts"),
            read_table(spark, base_dir, "calendar_days"))


def offer_datamart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The datamart from the Parquet tables, written as a table."""
    offers, dayparts, calendar = _dims(spark, base_dir)
    result = offer_datamart_of(read_table(spark, base_dir, "pos_sales"), offers, dayparts, calendar)
    return write_and_read_back(spark, result, "offer_datamart")


def offer_datamart_from_files(spark: SparkSession, fact_dirs: Sequence[str],
                              offers_path: str, offers_header: bool,
                              dayparts_path: str, dayparts_header: bool,
                              calendar_path: str, calendar_header: bool,
                              target: str) -> DataFrame:
    """The datamart from delivered files, written as a Parquet table at ``target``.

    The fact is tab-separated text in several folders, read under one fixed
    all-text schema.  Each dimension is a CSV file whose header choice is given
    explicitly, since one of them is delivered without a header line.
    """
    fact = read_tsv_multi(spark, fact_dirs, SCHEMAS["pos_sales"])
    offers = read_csv(spark, offers_path, header=offers_header, schema=SCHEMAS["store_offers"])
    dayparts = read_csv(spark, dayparts_path, header=dayparts_header, schema=SCHEMAS["dayparts"])
    calendar = read_csv(spark, calendar_path, header=calendar_header, schema=SCHEMAS["calendar_days"])
    result = offer_datamart_of(fact, offers, dayparts, calendar)
    result.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


OFFER_DATAMART_SQL = """
WITH s AS (
  SELECT * FROM pos_sales
  WHERE TRY_CAST(territory_code AS INTEGER) = 840 AND TRY_CAST(line_seq AS INTEGER) = 1
    AND TRY_CAST(offer_applied AS INTEGER) = 1 AND event_type = 'TRX_Sale'),
j AS (
  SELECT s.* FROM s JOIN store_offers o
    ON s.territory_code = o.territory_code
   AND TRY_CAST(s.store_code AS BIGINT) = TRY_CAST(o.store_id AS BIGINT))
SELECT j.territory_code, j.order_key, j.location_id, j.business_date, j.daypart_id,
       j.store_code, j.txn_start_ts, j.area_type, j.delivery_method,
       c.weekday_name, d.daypart_desc,
       coalesce(TRY_CAST(j.net_amount AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS net_amount,
       coalesce(CAST(TRY_CAST(j.net_amount AS DECIMAL(18,2)) + TRY_CAST(j.tax_amount AS DECIMAL(18,2))
                     AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS gross_amount,
       coalesce(TRY_CAST(j.item_qty AS BIGINT), 0) AS item_qty,
       coalesce(TRY_CAST(j.order_seconds AS BIGINT), 0) AS order_seconds,
       coalesce(TRY_CAST(j.digital_offer_id AS BIGINT), 0) AS digital_offer_id,
       coalesce(TRY_CAST(j.customer_ref AS BIGINT), 0) AS customer_ref,
       coalesce(TRY_CAST(j.offer_id AS BIGINT), 0) AS offer_id,
       840 AS country_code
FROM j LEFT JOIN dayparts d ON j.daypart_id = d.daypart_id
       LEFT JOIN calendar_days c ON c.cal_date = j.business_date
"""


def offer_sales_by_weekday_daypart_of(datamart: DataFrame) -> DataFrame:
    return datamart.groupBy("weekday_name", "daypart_desc").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_key").alias("n_orders"),
        F.sum("net_amount").cast("decimal(38,2)").alias("net_total"),
        F.sum("gross_amount").cast("decimal(38,2)").alias("gross_total"),
        F.sum("order_seconds").alias("total_seconds"))


def offer_sales_by_weekday_daypart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer datamart lines, orders, amounts and seconds per weekday and daypart."""
    offers, dayparts, calendar = _dims(spark, base_dir)
    mart = offer_datamart_of(read_table(spark, base_dir, "pos_sales"), offers, dayparts, calendar)
    return offer_sales_by_weekday_daypart_of(mart)


OFFER_SALES_BY_WEEKDAY_DAYPART_SQL = f"""
SELECT weekday_name, daypart_desc, COUNT(*) AS n_lines, COUNT(DISTINCT order_key) AS n_orders,
       CAST(SUM(net_amount) AS DECIMAL(38,2)) AS net_total,
       CAST(SUM(gross_amount) AS DECIMAL(38,2)) AS gross_total,
       CAST(SUM(order_seconds) AS BIGINT) AS total_seconds
FROM ({OFFER_DATAMART_SQL}) GROUP BY weekday_name, daypart_desc
"""


def pos_enrich_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point-of-sale line with its daypart description and weekday name."""
    _, dayparts, calendar = _dims(spark, base_dir)
    fact = read_table(spark, base_dir, "pos_sales").select(
        "order_key", "line_seq", "store_code", "business_date", "daypart_id")
    return enrich_dimensions(fact, dayparts, calendar).select(
        "order_key", "line_seq", "store_code", "business_date", "daypart_id", "daypart_desc",
        "weekday_name")


POS_ENRICH_DIMENSIONS_SQL = """
SELECT p.order_key, p.line_seq, p.store_code, p.business_date, p.daypart_id, d.daypart_desc,
       c.weekday_name
FROM pos_sales p LEFT JOIN dayparts d ON p.daypart_id = d.daypart_id
                 LEFT JOIN calendar_days c ON c.cal_date = p.business_date
"""


def store_include_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale lines of stores on the include list, padding ignored."""
    fact = read_table(spark, base_dir, "pos_sales").select(
        "order_key", "line_seq", "territory_code", "store_code")
    return store_matches(fact, read_table(spark, base_dir, "store_offers")).select(
        "order_key", "line_seq", "territory_code", "store_code", "store_id", "eff_start", "eff_end")


STORE_INCLUDE_MATCH_SQL = """
SELECT p.order_key, p.line_seq, p.territory_code, p.store_code, o.store_id, o.eff_start, o.eff_end
FROM pos_sales p JOIN store_offers o
  ON p.territory_code = o.territory_code
 AND TRY_CAST(p.store_code AS BIGINT) = TRY_CAST(o.store_id AS BIGINT)
"""


def pos_fill_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order measures per line with zero defaults and a gross amount."""
    fact = read_table(spark, base_dir, "pos_sales")
    return fill_measures(fact).select("order_key", "line_seq", "net_amount", "tax_amount",
                                      "gross_amount", "item_qty", "order_seconds")


POS_FILL_MEASURES_SQL = """
SELECT order_key, line_seq,
       coalesce(TRY_CAST(net_amount AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS net_amount,
       coalesce(TRY_CAST(tax_amount AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS tax_amount,
       coalesce(CAST(TRY_CAST(net_amount AS DECIMAL(18,2)) + TRY_CAST(tax_amount AS DECIMAL(18,2))
                     AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS gross_amount,
       coalesce(TRY_CAST(item_qty AS BIGINT), 0) AS item_qty,
       coalesce(TRY_CAST(order_seconds AS BIGINT), 0) AS order_seconds
FROM pos_sales
"""


def pos_distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale lines with exact repeats removed."""
    return distinct_rows(read_table(spark, base_dir, "pos_sales"))


POS_DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM pos_sales"


def cache_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table, cached once for the session.

    Spark matches cached data by plan, so every later query that scans the same
    table (the datamart, the enrichment, the measures) reads the cache instead
    of the files.  Partitions that do not fit in memory spill to disk.
    """
    return read_table(spark, base_dir, "pos_sales").persist(StorageLevel.MEMORY_AND_DISK)


def release_fact(spark: SparkSession, base_dir: str) -> None:
    """Drop the cached fact when the datamart work is done."""
    read_table(spark, base_dir, "pos_sales").unpersist()


def datamart_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine fact columns plus ``country_code`` 840, over the cached fact."""
    fact = cache_fact(spark, base_dir)
    return fact.select(*PASS_THROUGH, F.lit(US_TERRITORY).cast("int").alias("country_code"))


DATAMART_PROJECTION_SQL = """
SELECT territory_code, order_key, location_id, business_date, daypart_id, store_code,
       txn_start_ts, area_type, delivery_method, 840 AS country_code
FROM pos_sales
"""


def pos_lines_by_store_hash(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    """Point-of-sale lines hash-partitioned so each store's lines sit together."""
    fact = read_table(spark, base_dir, "pos_sales").select("order_key", "line_seq", "store_code")
    return partition_by_hash(fact, "store_code", n)


def store_sales_ranking(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Stores ranked by net sales within their territory.

    Counts first lines of sales (``TRX_Sale``, line 1) per territory and store
    number (zero padding ignored; lines without a numeric store are left out):
    distinct orders and net sales with missing amounts as 0.  The sums are
    partial aggregates, so the store with a tenth of all lines is combined per
    partition; only one row per store reaches the ranking.
    """
    fact = read_table(spark, base_dir, "pos_sales")
    # Some lines are delivered twice; distinct comes after the filter, so only sales move.
    lines = distinct_rows(fact.where((F.col("event_type") == "TRX_Sale") & (as_integer("line_seq", "int") == 1))).select(
        "territory_code", as_integer("store_code").alias("store_no"), "order_key",
        F.coalesce(as_decimal("net_amount"), F.lit(0).cast("decimal(18,2)")).alias("net"))
    stores = (lines.where(F.col("store_no").isNotNull())
              .groupBy("territory_code", "store_no")
              .agg(F.count_distinct("order_key").alias("n_orders"),
                   F.sum("net").cast("decimal(38,2)").alias("net_sales")))
    order = [F.col("net_sales").desc(), F.col("store_no").asc()]
    return rank_within(stores, "territory_code", order, k=k)


STORE_SALES_RANKING_SQL = """
SELECT territory_code, store_no, n_orders, net_sales,
       CAST(row_number() OVER (PARTITION BY territory_code ORDER BY net_sales DESC, store_no) AS INTEGER) AS rank
FROM (SELECT territory_code, TRY_CAST(store_code AS BIGINT) AS store_no,
             COUNT(DISTINCT order_key) AS n_orders,
             CAST(SUM(coalesce(TRY_CAST(net_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(38,2)) AS net_sales
      FROM (SELECT DISTINCT * FROM pos_sales)
      WHERE event_type = 'TRX_Sale' AND TRY_CAST(line_seq AS INTEGER) = 1
        AND TRY_CAST(store_code AS BIGINT) IS NOT NULL
      GROUP BY 1, 2)
"""
