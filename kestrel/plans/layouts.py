"""Layout jobs: rule-based partitioning of orders and the resulting partition profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.layout import customer_rule, partition_by_rule, partition_profile
from kestrel.plans.common import read_table


def orders_by_customer_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders routed to partition 0 (null or id below 2) or 1 (every other id).

    The rows physically sit in the partition named, which ``partition``
    reports.  A two-way rule puts most rows in one partition by design; use it
    to separate special keys, not to balance load.
    """
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", "customer_id")
    return partition_by_rule(orders, customer_rule(), 2)


ORDERS_BY_CUSTOMER_RULE_SQL = """
SELECT order_id, customer_id,
       CAST(CASE WHEN customer_id IS NULL OR customer_id < 2 THEN 0 ELSE 1 END AS INTEGER) AS partition
FROM shop_orders
"""


def partition_profile_of_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct customers in each partition of the customer-rule layout."""
    # The rule gives the partition's number, so no row has to move there to be counted.
    orders = read_table(spark, base_dir, "shop_orders").select("customer_id", customer_rule().alias("partition"))
    return partition_profile(orders, "customer_id")


PARTITION_PROFILE_SQL = f"""
SELECT partition, COUNT(*) AS n_rows,
       COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n_keys
FROM ({ORDERS_BY_CUSTOMER_RULE_SQL}) GROUP BY partition
"""
