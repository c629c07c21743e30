"""Shop orders and order items: revenue, top customers, order reviews and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import add_calendar_fields, utc_wall
from kestrel.functions.formatting import format_rows
from kestrel.operators.broadcast import broadcast_if_small
from kestrel.operators import relational as R
from kestrel.operators.layout import lookup_bucketed, write_bucketed
from kestrel.plans.common import read_table, scratch_dir, write_and_read_back
from kestrel.sinks.files import append_table, delimited_lines, write_snapshot
from kestrel.sources.tables import SCHEMAS

MONEY = "decimal(38,2)"


def _utc_date(col: str = "order_date"):
    return F.to_date(utc_wall(col)).alias(col)


# ------------------------------------------------------------------ daily revenue

def daily_revenue_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct orders per order date.

    Items are first reduced to one row per order (sum, count); that partial
    aggregate shares the join's hash partitioning on ``order_id``, so the join
    and the per-order step cost one shuffle of the items, and the distinct order
    count becomes a plain count of joined orders.
    """
    per_order = (items.groupBy("order_id")
                 .agg(F.sum("subtotal").alias("rev"), F.count(F.lit(1)).alias("n")))
    joined = orders.select("order_id", _utc_date()).join(per_order, "order_id")
    return (joined.groupBy("order_date")
            .agg(F.sum("rev").cast(MONEY).alias("revenue"),
                 F.sum("n").alias("n_items"),
                 F.count(F.lit(1)).alias("n_orders")))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue from the raw orders and items, written as a table."""
    result = daily_revenue_of(read_table(spark, base_dir, "shop_orders"),
                              read_table(spark, base_dir, "order_items"))
    return write_and_read_back(spark, result, "daily_revenue")


DAILY_REVENUE_SQL = """
SELECT CAST(timezone('UTC', o.order_date) AS DATE) AS order_date,
       CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) AS n_items,
       COUNT(DISTINCT i.order_id) AS n_orders
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY 1
"""


# ------------------------------------------------------------------ top customer per day

def top_customer_per_day_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order date, the largest single item subtotal and its customer.

    Each order is first reduced to its largest item; per date the maximum of
    ``(amount, -customer)`` then picks the largest amount and, among ties, the
    smallest customer, as a partial aggregate that tolerates a hot date.
    """
    per_order = (items.where(F.col("subtotal").isNotNull())
                 .groupBy("order_id").agg(F.max("subtotal").alias("amount")))
    joined = (orders.where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", _utc_date())
              .join(per_order, "order_id"))
    best = (joined.groupBy("order_date")
            .agg(F.max(F.struct(F.col("amount"), (-F.col("customer_id")).alias("neg"))).alias("b")))
    return best.select("order_date", (-F.col("b.neg")).alias("customer_id"),
                       F.col("b.amount").alias("max_subtotal"))


def top_customer_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date, the customer of the largest single item subtotal."""
    return top_customer_per_day_of(read_table(spark, base_dir, "shop_orders"),
                                   read_table(spark, base_dir, "order_items"))


TOP_CUSTOMER_PER_DAY_SQL = """
WITH j AS (
  SELECT CAST(timezone('UTC', o.order_date) AS DATE) AS d, o.customer_id AS c, i.subtotal AS s
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE i.subtotal IS NOT NULL AND o.customer_id IS NOT NULL),
m AS (SELECT d, MAX(s) AS ms FROM j GROUP BY d)
SELECT m.d AS order_date, MIN(j.c) AS customer_id, m.ms AS max_subtotal
FROM m JOIN j ON j.d = m.d AND j.s = m.ms
GROUP BY m.d, m.ms
"""


# ------------------------------------------------------------------ order totals

def order_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum("subtotal").cast(MONEY).alias("order_total"))


def large_orders_by_status(spark: SparkSession, base_dir: str, status: str = "CANCELED",
                           min_total: str = "1000.00") -> DataFrame:
    """Orders of ``status`` (exact text) whose item total reaches ``min_total``.

    The orders of one status are a small slice, so the items are first cut to
    that slice with a semi-join (broadcast when adaptive execution measures it
    small) and only the matching items are summed.
    """
    orders = (read_table(spark, base_dir, "shop_orders")
              .where(F.col("status") == F.lit(status)).select("order_id"))
    items = read_table(spark, base_dir, "order_items").join(orders, "order_id", "left_semi")
    return order_totals(items).where(F.col("order_total") >= F.lit(min_total).cast(MONEY))


LARGE_ORDERS_BY_STATUS_SQL = """
SELECT o.order_id, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS order_total
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
WHERE o.status = 'CANCELED'
GROUP BY o.order_id
HAVING SUM(i.subtotal) >= 1000.00
"""


def largest_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order with the largest item total; the smallest id wins a tie."""
    items = read_table(spark, base_dir, "order_items")
    return (R.top_group_by_total(items, "order_id", "subtotal", "order_total")
            .select("order_id", F.col("order_total").cast(MONEY).alias("order_total")))


LARGEST_ORDER_SQL = """
SELECT order_id, order_total FROM (
  SELECT order_id, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS order_total
  FROM order_items GROUP BY order_id HAVING SUM(subtotal) IS NOT NULL)
ORDER BY order_total DESC, order_id ASC LIMIT 1
"""


def average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total item revenue divided by the distinct orders that have items."""
    items = read_table(spark, base_dir, "order_items")
    out = items.agg(F.sum("subtotal").cast(MONEY).alias("revenue"),
                    F.count_distinct("order_id").alias("n_orders"))
    return out.withColumn(
        "avg_order_value",
        F.when(F.col("n_orders") > 0, F.col("revenue").cast("double") / F.col("n_orders").cast("double")))


AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT order_id) AS n_orders,
       CAST(SUM(subtotal) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value
FROM order_items
"""


def order_item_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the order items: counts, totals, mean and extremes."""
    items = read_table(spark, base_dir, "order_items")
    return items.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("subtotal").alias("n_subtotal"),
        F.sum("subtotal").cast(MONEY).alias("revenue"), F.avg("quantity").alias("mean_quantity"),
        F.min("subtotal").alias("min_subtotal"), F.max("subtotal").alias("max_subtotal"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("product_id").alias("n_products"))


ORDER_ITEM_PROFILE_SQL = """
SELECT COUNT(*) AS n_rows, COUNT(subtotal) AS n_subtotal,
       CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue, AVG(quantity) AS mean_quantity,
       MIN(subtotal) AS min_subtotal, MAX(subtotal) AS max_subtotal,
       COUNT(DISTINCT order_id) AS n_orders, COUNT(DISTINCT product_id) AS n_products
FROM order_items
"""


def integer_mean_quantity_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: total quantity, item rows and their truncated mean."""
    items = read_table(spark, base_dir, "order_items")
    return (R.integer_mean_by(items, "product_id", "quantity")
            .select("product_id", F.col("total").alias("total_quantity"), "n_rows",
                    F.col("mean").alias("mean_quantity")))


INTEGER_MEAN_QUANTITY_BY_PRODUCT_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity, COUNT(*) AS n_rows,
       CAST(SUM(quantity) AS BIGINT) // COUNT(*) AS mean_quantity
FROM order_items GROUP BY product_id
"""


# ------------------------------------------------------------------ orders alone

def order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders per status value as stored."""
    return R.count_by(read_table(spark, base_dir, "shop_orders"), "status", "n_orders")


ORDER_STATUS_COUNTS_SQL = "SELECT status, COUNT(*) AS n_orders FROM shop_orders GROUP BY status"


def review_rules():
    """The three review rules over order id and status (case-sensitive text)."""
    oid, status = F.col("order_id"), F.col("status")
    pending = status.contains("PENDING")
    return {
        1: (oid > 100) | pending,
        2: (oid > 1000) & (pending | (status == "CANCELLED")),
        3: (oid > 1000) & (status != "COMPLETE"),
    }


def flagged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (order, matching rule), from a single scan of the orders."""
    rules = review_rules()
    hits = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules.items()]),
                    lambda x: x.isNotNull())
    orders = read_table(spark, base_dir, "shop_orders")
    return (orders.select("order_id", "status", F.explode(hits).alias("rule"))
            .select("order_id", "rule", "status"))


FLAGGED_ORDERS_SQL = """
SELECT order_id, 1 AS rule, status FROM shop_orders
 WHERE order_id > 100 OR contains(status, 'PENDING')
UNION ALL
SELECT order_id, 2 AS rule, status FROM shop_orders
 WHERE order_id > 1000 AND (contains(status, 'PENDING') OR status = 'CANCELLED')
UNION ALL
SELECT order_id, 3 AS rule, status FROM shop_orders
 WHERE order_id > 1000 AND status <> 'COMPLETE'
"""


def join_orders_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item whose order exists, with the order's date, customer and status."""
    return (items.join(orders, "order_id")
            .select("order_id", "order_date", "customer_id", "status", "item_id",
                    "product_id", "quantity", "subtotal"))


def order_items_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order item with its order's date, customer and status."""
    return join_orders_items(read_table(spark, base_dir, "shop_orders"),
                             read_table(spark, base_dir, "order_items"))


ORDER_ITEMS_JOINED_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, o.status, i.item_id, i.product_id,
       i.quantity, i.subtotal
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
"""


def earliest_orders(spark: SparkSession, base_dir: str, k: int = 100, order_by=None,
                    reverse: bool = False) -> DataFrame:
    """First ``k`` orders by ``order_by`` (default order time, then id)."""
    cols = order_by or ["order_date", "order_id"]
    orders = read_table(spark, base_dir, "shop_orders")
    return R.take_ordered(orders, [F.col(c) for c in cols], k, reverse)


EARLIEST_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_date, order_id) AS INTEGER) AS position,
       order_id, order_date, customer_id, status
FROM shop_orders QUALIFY position <= 100
"""


def orders_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` orders, for a quick look."""
    return R.preview(read_table(spark, base_dir, "shop_orders"), n)


def order_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order as a labelled text line and a name-to-value map."""
    orders = read_table(spark, base_dir, "shop_orders")
    return format_rows(orders, ["order_id", "customer_id", "status"], key="order_id")


def order_calendar_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case weekday name and week of the month of each order date."""
    orders = read_table(spark, base_dir, "shop_orders")
    return add_calendar_fields(orders, "order_date").select("order_id", "weekday", "week_of_month")


ORDER_CALENDAR_FIELDS_SQL = """
SELECT order_id, upper(dayname(d)) AS weekday,
       CAST((day(d) + dayofweek(date_trunc('month', d)) - 1) // 7 + 1 AS INTEGER) AS week_of_month
FROM (SELECT order_id, CAST(timezone('UTC', order_date) AS DATE) AS d FROM shop_orders)
"""


# ------------------------------------------------------------------ SQL over named tables

STATUS_REVENUE_QUERY = """
SELECT o.status, COUNT(*) AS n_items, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
FROM orders o JOIN items i ON o.order_id = i.order_id
GROUP BY o.status
"""


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each table under its keyword name and run ``query`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def sql_over_registered_tables(spark: SparkSession, base_dir: str,
                               query: str = STATUS_REVENUE_QUERY) -> DataFrame:
    """Item count and revenue per order status, answered by SQL over named tables."""
    return sql_over_views(spark, query, orders=read_table(spark, base_dir, "shop_orders"),
                          items=read_table(spark, base_dir, "order_items"))


SQL_OVER_REGISTERED_TABLES_SQL = """
SELECT o.status, COUNT(*) AS n_items, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.status
"""


# ------------------------------------------------------------------ writes

def revenue_snapshot(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                     files: int = 1, base: str | None = None) -> DataFrame:
    """Daily revenue written to ``base/<dd-MM-yyyy-HH-mm-ss of as_of>`` as ``files`` files."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    base = base or scratch_dir(spark, "revenue_snapshot")
    result = daily_revenue_of(read_table(spark, base_dir, "shop_orders"),
                              read_table(spark, base_dir, "order_items"))
    path = write_snapshot(result, base, as_of, files=files)
    return spark.read.parquet(path)


REVENUE_SNAPSHOT_SQL = DAILY_REVENUE_SQL


def orders_pipe_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Orders as ``|``-separated text with ``NULL`` for nulls; returns the written lines."""
    target = target or scratch_dir(spark, "orders_pipe_export")
    orders = read_table(spark, base_dir, "shop_orders")
    delimited_lines(orders, "|", "NULL").write.text(target)
    return spark.read.text(target).withColumnRenamed("value", "line")


ORDERS_PIPE_EXPORT_SQL = """
SELECT concat_ws('|', CAST(order_id AS VARCHAR),
                 coalesce(strftime(timezone('UTC', order_date), '%Y-%m-%d %H:%M:%S'), 'NULL'),
                 coalesce(CAST(customer_id AS VARCHAR), 'NULL'),
                 coalesce(status, 'NULL')) AS line
FROM shop_orders
"""


def append_daily(spark: SparkSession, df: DataFrame, table: str, ts_col: str,
                 location: str) -> list[dt.date]:
    """Append ``df`` to ``table`` one UTC day at a time, creating it on the first run.

    Each run keeps ``day_start <= ts < next_day_start``, a range on the stored
    column that Parquet scans answer from row-group statistics; the list of
    days is small (one value per calendar day).
    """
    days = [r[0] for r in df.select(F.to_date(utc_wall(ts_col)).alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        one_day = df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))
        append_table(one_day, table, location=location)
    return days


def orders_daily_append(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Orders appended day by day to a catalog table; returns the table."""
    location = scratch_dir(spark, "orders_daily")
    table = table or "orders_daily_" + location.rsplit("-", 1)[-1]
    orders = read_table(spark, base_dir, "shop_orders")
    append_daily(spark, orders, table, "order_date", location)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(location)


ORDERS_DAILY_APPEND_SQL = "SELECT order_id, order_date, customer_id, status FROM shop_orders"


def csv_orders_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Read an orders CSV export (header, ``yyyy-MM-dd HH:mm:ss`` times) under the
    declared schema and write it as Parquet; fails if ``dst`` already exists."""
    df = (spark.read.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
          .option("timeZone", "UTC").schema(SCHEMAS["shop_orders"]).csv(src))
    df.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def orders_of_customer_from(spark: SparkSession, layout_path: str, customer_id: int,
                            buckets: int) -> DataFrame:
    """Orders of one customer from a customer-bucketed layout; only the bucket
    folder holding the customer is listed and read."""
    return lookup_bucketed(spark, layout_path, "customer_id", customer_id, buckets,
                           SCHEMAS["shop_orders"])


def orders_of_customer(spark: SparkSession, base_dir: str, customer_id: int = 7,
                       buckets: int = 64, files_per_bucket: int = 4, layout: str | None = None) -> DataFrame:
    """Orders of one customer, read from orders laid out in customer buckets.

    ``layout``: a folder with that layout from an earlier call; without it the orders
    are laid out first, in a new folder.

    Size ``buckets * files_per_bucket`` so each written file is a comfortable
    size; a hot customer's bucket is still written by ``files_per_bucket`` tasks.
    """
    path = layout or scratch_dir(spark, "orders_by_customer")
    if not layout:
        write_bucketed(read_table(spark, base_dir, "shop_orders"), "customer_id", buckets, path,
                       files_per_bucket)
    return orders_of_customer_from(spark, path, customer_id, buckets)


ORDERS_OF_CUSTOMER_SQL = "SELECT order_id, order_date, customer_id, status FROM shop_orders WHERE customer_id = 7"


# ------------------------------------------------------------------ revenue by category and by customer

def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item revenue, item rows, units and distinct orders per product category.

    The catalogue is a fixed-size table, broadcast after a size check, so the
    items are never shuffled for the join and a best-selling product costs
    nothing extra; the aggregate then combines per partition before its shuffle.
    """
    catalogue = read_table(spark, base_dir, "products").select("product_id", "category_id")
    items = read_table(spark, base_dir, "order_items").distinct()  # some rows are delivered twice
    return (items.join(broadcast_if_small(catalogue), "product_id")
            .groupBy("category_id")
            .agg(F.sum("subtotal").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("n_items"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.count_distinct("order_id").alias("n_orders")))


CATEGORY_REVENUE_SQL = """
SELECT p.category_id, CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS n_items,
       CAST(SUM(i.quantity) AS BIGINT) AS units, COUNT(DISTINCT i.order_id) AS n_orders
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
GROUP BY p.category_id
"""


def customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders placed, orders with items, item rows and item revenue.

    Items are reduced to one row per order before the join, and the per-customer
    sums are partial aggregates, so the hot customer is combined per partition.
    Orders without a customer are left out.
    """
    per_order = (read_table(spark, base_dir, "order_items").distinct().groupBy("order_id")
                 .agg(F.sum("subtotal").alias("rev"), F.count(F.lit(1)).alias("n")))
    orders = (read_table(spark, base_dir, "shop_orders").where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id"))
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("n").alias("n_orders_with_items"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_items"),
        F.sum("rev").cast(MONEY).alias("revenue"))


CUSTOMER_REVENUE_SQL = """
SELECT o.customer_id, COUNT(*) AS n_orders, COUNT(t.n) AS n_orders_with_items,
       CAST(coalesce(SUM(t.n), 0) AS BIGINT) AS n_items, CAST(SUM(t.rev) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o
LEFT JOIN (SELECT order_id, SUM(subtotal) AS rev, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id) t
  ON t.order_id = o.order_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
"""
