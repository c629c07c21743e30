"""Declared schemas of the shop's tables and a reader that applies them.

Every table is one Parquet data set named ``<name>.parquet`` under a base
folder.  Reading with the declared schema skips inference and fixes the
column types that later exact arithmetic (decimals) and time handling (UTC
timestamps) rely on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "shop_orders": "order_id BIGINT, order_date TIMESTAMP, customer_id BIGINT, status STRING",
    "order_items": ("item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
                    "subtotal DECIMAL(18,2), unit_price DECIMAL(18,2)"),
    "products": ("product_id BIGINT, category_id INT, name STRING, description STRING, "
                 "price DOUBLE, image STRING"),
    "pos_sales": ("order_key STRING, territory_code STRING, store_code STRING, "
                  "business_date STRING, location_id STRING, txn_start_ts STRING, "
                  "daypart_id STRING, line_seq STRING, event_type STRING, "
                  "offer_applied STRING, area_type STRING, delivery_method STRING, "
                  "net_amount STRING, tax_amount STRING, item_qty STRING, "
                  "order_seconds STRING, digital_offer_id STRING, customer_ref STRING, "
                  "offer_id STRING"),
    "dayparts": "daypart_id STRING, daypart_desc STRING, real_segment_flag STRING",
    "store_offers": "territory_code STRING, store_id STRING, eff_start STRING, eff_end STRING",
    "calendar_days": ("cal_date STRING, weekday_name STRING, cal_year STRING, cal_month STRING, "
                      "month_name STRING, week_of_year STRING, quarter STRING, "
                      "day_of_year STRING, holiday_flag STRING, fiscal_period STRING"),
    "listed_companies": "symbol STRING, record STRING",
    "stock_prices": ("symbol STRING, trade_date STRING, open DOUBLE, close DOUBLE, "
                     "high DOUBLE, low DOUBLE, volume BIGINT"),
    "auction_bids": ("auctionid BIGINT, bid DOUBLE, bidtime DOUBLE, bidder STRING, "
                     "bidderrate INT, openbid DOUBLE, price DOUBLE, item STRING"),
    "feed_messages": ("topic STRING, partition_id INT, msg_offset BIGINT, event_ts TIMESTAMP, "
                      "arrival_ts TIMESTAMP, msg_key STRING, value STRING"),
    "person_docs": "file_path STRING, body STRING",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every data file is one unit of arrival.

    A file stream watches a folder: the table's own, or for a table in one file the
    base folder with a glob for that file.  Works on any file system Spark knows;
    an absent table raises ``FileNotFoundError``.
    """
    path = table_path(base_dir, name)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(location):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)
