"""Product catalogue: rankings, price lists, histograms and name searches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from kestrel.operators import relational as R
from kestrel.plans.common import read_table
from kestrel.session import scratch_dir
from kestrel.sinks.files import write_csv
from kestrel.sources.files import CORRUPT, parse_delimited, read_text, sql_on_file
from kestrel.sources.tables import table_path


def _by_price(descending: bool):
    price = F.col("price")
    return [price.desc_nulls_last() if descending else price.asc_nulls_last(), F.col("product_id").asc()]


def rank_products_in_category(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Products by price within each category, most expensive first, 1-based."""
    products = read_table(spark, base_dir, "products").select("category_id", "product_id", "name", "price")
    return R.rank_within(products, "category_id", _by_price(True), k=k)


RANK_PRODUCTS_IN_CATEGORY_SQL = """
SELECT category_id, product_id, name, price,
       CAST(row_number() OVER (PARTITION BY category_id
                               ORDER BY price DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM products
"""


def category_price_lists(spark: SparkSession, base_dir: str, descending: bool = False) -> DataFrame:
    """Per category, the sorted list of known prices and the product count."""
    products = read_table(spark, base_dir, "products")
    return products.groupBy("category_id").agg(
        F.sort_array(F.collect_list("price"), asc=not descending).alias("prices"),
        F.count(F.lit(1)).alias("n_products"))


CATEGORY_PRICE_LISTS_SQL = """
SELECT category_id,
       coalesce(list(price ORDER BY price) FILTER (WHERE price IS NOT NULL), []::DOUBLE[]) AS prices,
       COUNT(*) AS n_products
FROM products GROUP BY category_id
"""


def category_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the ascending list of its product ids."""
    return R.collect_by(read_table(spark, base_dir, "products"), "category_id", "product_id",
                        "product_ids")


CATEGORY_PRODUCT_IDS_SQL = """
SELECT category_id, list(product_id ORDER BY product_id) AS product_ids
FROM products GROUP BY category_id
"""


def category_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, product prices counted in ten bins of width 10."""
    return R.histogram_by(read_table(spark, base_dir, "products"), "category_id", "price", 10, 10)


CATEGORY_PRICE_HISTOGRAM_SQL = (
    "SELECT category_id, [" + ", ".join(
        f"count(*) FILTER (WHERE price >= {10 * i} AND price < {10 * (i + 1)})" for i in range(10))
    + "] AS bins, count(*) FILTER (WHERE price IS NOT NULL AND (price < 0 OR price >= 100)) AS rejected,"
    " count(*) FILTER (WHERE price IS NULL) AS no_price FROM products GROUP BY category_id")


def top_products_by_price(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive products, numbered."""
    products = (read_table(spark, base_dir, "products").where(F.col("price").isNotNull())
                .select("product_id", "name", "price"))
    return R.top_k(products, _by_price(True), k)


TOP_PRODUCTS_BY_PRICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, product_id) AS INTEGER) AS position,
       product_id, name, price
FROM products WHERE price IS NOT NULL QUALIFY position <= 10
"""


def products_sorted_by_price(spark: SparkSession, base_dir: str, descending: bool = False) -> DataFrame:
    """All products in a global price order, numbered."""
    products = read_table(spark, base_dir, "products").select("product_id", "price")
    return R.number_rows(products, _by_price(descending))


PRODUCTS_SORTED_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY price ASC NULLS LAST, product_id) AS position, product_id, price
FROM products
"""


def products_in_price_range(spark: SparkSession, base_dir: str, lo: float = 13, hi: float = 19) -> DataFrame:
    """Products whose price lies in ``[lo, hi]``."""
    products = read_table(spark, base_dir, "products").select("product_id", "category_id", "name", "price")
    return R.filter_compare(products, "price", "between", lo, hi)


PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT product_id, category_id, name, price FROM products WHERE price BETWEEN 13 AND 19
"""


def products_name_contains(spark: SparkSession, base_dir: str, any_of=("Tent", "Kayak"),
                           negate: bool = False) -> DataFrame:
    """Products whose name contains any of several substrings, or none of them."""
    products = read_table(spark, base_dir, "products").select("product_id", "name")
    return R.filter_contains(products, "name", list(any_of), negate)


PRODUCTS_NAME_CONTAINS_SQL = """
SELECT product_id, name FROM products WHERE contains(name, 'Tent') OR contains(name, 'Kayak')
"""


def products_name_like(spark: SparkSession, base_dir: str, pattern: str = "%Runner Shoe%") -> DataFrame:
    """Products whose name matches a SQL LIKE pattern."""
    products = read_table(spark, base_dir, "products").select("product_id", "name")
    return R.filter_like(products, "name", pattern)


PRODUCTS_NAME_LIKE_SQL = "SELECT product_id, name FROM products WHERE name LIKE '%Runner Shoe%'"


# ------------------------------------------------------------------ delimited load with quarantine

PRODUCT_SCHEMA = StructType([
    StructField("product_id", LongType()), StructField("category_id", IntegerType()),
    StructField("name", StringType()), StructField("description", StringType()),
    StructField("price", DoubleType()), StructField("image", StringType())])


@dataclass
class DelimitedLoad:
    rows: DataFrame
    corrupt_count: int
    quarantine: str


def load_with_quarantine(spark: SparkSession, path: str, schema: StructType, quarantine: str,
                         sep: str = ",") -> DelimitedLoad:
    """Load delimited lines; lines with the wrong field count go verbatim to
    ``quarantine`` and are counted once, while writing them."""
    parsed = parse_delimited(read_text(spark, path), schema, sep)
    observed = Observation("corrupt_lines")
    (parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("value"))
     .observe(observed, F.count(F.lit(1)).alias("n"))
     .write.mode("errorifexists").text(quarantine))
    rows = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return DelimitedLoad(rows, int(observed.get["n"]), quarantine)


def products_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the catalogue as CSV with a header and return the export, read back."""
    path = scratch_dir(spark, "products_csv")
    products = read_table(spark, base_dir, "products")
    write_csv(products, path, header=True, escape='"')
    # Nulls are written as nothing and empty texts as "".  With a null value that no text
    # has, the reader keeps them apart too.
    return spark.read.schema(products.schema).options(
        header=True, escape='"', emptyValue="", nullValue="\u0000", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def products_by_file_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, name and price of all products, by SQL on the table's file."""
    return sql_on_file(spark, "parquet", table_path(base_dir, "products"), ["product_id", "name", "price"])


PRODUCTS_CSV_EXPORT_SQL = "SELECT * FROM products"
PRODUCTS_BY_FILE_QUERY_SQL = "SELECT product_id, name, price FROM products"
