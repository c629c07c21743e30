"""What customers buy together, and how many of them come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import utc_wall
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.plans.common import read_table


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    Each order is reduced to its sorted set of products, so repeated rows change nothing
    and an order with very many rows holds no more than the catalogue.  Pairs are built from
    that set and counted before they are shuffled.
    """
    baskets = items.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    others = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (firsts.select("product_a", F.explode(others).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_together")))
    sold = broadcast_if_small(baskets.select(F.explode("products").alias("product"))
                              .groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    n_orders = items.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (pairs.join(sold.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(sold.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "n_together", "n_a", "n_b",
                    (F.col("n_together") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market basket analysis over all order items."""
    return bought_together(read_table(spark, base_dir, "order_items").select("order_id", "product_id"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_together, sa.n AS n_a, sb.n AS n_b,
       CAST(n_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Share of each week's new customers who order again in the weeks after.

    Weeks start on Sunday, UTC.  A customer is reduced to the set of weeks with an order,
    combined before the shuffle, so a customer with very many orders costs no more.
    """
    day = F.to_date(utc_wall("order_date"))
    week = F.date_sub(day, F.dayofweek(day) - 1)
    customers = (orders.where(F.col("customer_id").isNotNull()).select("customer_id", week.alias("week"))
                 .groupBy("customer_id").agg(F.collect_set("week").alias("weeks")))
    later = F.datediff("week", "cohort_week") / 7
    active = (customers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", later.cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("n_customers")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "n_customers",
                    (F.col("n_customers") / F.col("cohort_size")).alias("retention")))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers come back, by the week of their first order."""
    return retention_by_cohort(read_table(spark, base_dir, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT customer_id, d - CAST(dayofweek(d) AS INTEGER) AS week
           FROM (SELECT customer_id, CAST(timezone('UTC', CAST(order_date AS TIMESTAMPTZ)) AS DATE) AS d
                 FROM shop_orders WHERE customer_id IS NOT NULL)),
c AS (SELECT customer_id, week, MIN(week) OVER (PARTITION BY customer_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, COUNT(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       COUNT(*) AS n_customers, COUNT(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
