"""Physical plans: broadcasts where promised, pushed filters, pruned columns and
pruned folders, no Python in the native jobs, and no full sort for a top-k."""

import os
import re

import pytest
from pyspark.sql import functions as F

from kestrel.operators.layout import lookup_bucketed, write_bucketed
from kestrel.plans import datamart, feed, products, retail
from kestrel.sources.tables import SCHEMAS, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.mark.parametrize("job", [
    retail.daily_revenue, retail.top_customer_per_day, retail.flagged_orders, retail.order_item_profile,
    products.rank_products_in_category, products.category_price_histogram,
    feed.word_count, feed.staff_merge_delta, feed.staff_day_history, feed.tokenize_posts,
    datamart.offer_sales_by_weekday_daypart,
])
def test_native_jobs_run_no_python(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.fixture
def no_automatic_broadcast(spark):
    """Only explicit, size-checked broadcasts remain."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_datamart_dimensions_are_broadcast(spark, sf_small, no_automatic_broadcast):
    offers, dayparts, calendar = datamart._dims(spark, sf_small)
    df = datamart.offer_datamart_of(read_table(spark, sf_small, "pos_sales"), offers, dayparts, calendar)
    text = plan(df)
    assert text.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in text


def test_catalogue_is_broadcast_for_category_revenue(spark, sf_small, no_automatic_broadcast):
    text = plan(retail.category_revenue(spark, sf_small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_growing_tables_are_not_broadcast_by_hint(spark, sf_small, no_automatic_broadcast):
    from kestrel.operators.broadcast import broadcast_if_small, estimated_bytes
    items = read_table(spark, sf_small, "order_items")
    assert estimated_bytes(items) > 0
    assert "BroadcastHashJoin" not in plan(
        read_table(spark, sf_small, "shop_orders").join(broadcast_if_small(items, limit_bytes=1000), "order_id"))


def test_stop_list_is_broadcast(spark, sf_small):
    stop = spark.createDataFrame([("the",)], "word STRING")
    tokens = read_table(spark, sf_small, "feed_messages").select(F.explode(F.split("value", " ")).alias("word"))
    assert "BroadcastHashJoin" in plan(tokens.join(F.broadcast(stop), "word", "left_anti"))


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(feed.word_count(spark, sf_small))
    assert "ReadSchema: struct<topic:string,value:string>" in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,posts)]" in text


def test_top_k_avoids_a_full_sort(spark, sf_small):
    text = plan(products.top_products_by_price(spark, sf_small))
    assert "TakeOrderedAndProject" in text


def test_bucketed_lookup_reads_one_folder(spark, sf_small, tmp_path):
    path = str(tmp_path / "orders_by_customer")
    write_bucketed(read_table(spark, sf_small, "shop_orders"), "customer_id", 16, path)
    df = lookup_bucketed(spark, path, "customer_id", 7, 16, SCHEMAS["shop_orders"])
    assert len([d for d in os.listdir(path) if d.startswith("_bucket=")]) == 16
    bucket = spark.sql("SELECT pmod(xxhash64(CAST(7 AS BIGINT)), 16)").first()[0]
    assert re.search(r"PartitionFilters: \[isnotnull\(_bucket#\d+\), \(_bucket#\d+ = %d\)\]" % bucket,
                     plan(df))


def test_global_numbering_sorts_once(spark, sf_small):
    df = products.products_sorted_by_price(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # the sorted rows were written before; numbering reads them and sorts nothing again
    assert "Exchange rangepartitioning" not in final


def test_cached_fact_serves_later_queries(spark, sf_small):
    datamart.datamart_projection(spark, sf_small).count()
    try:
        text = plan(datamart.pos_enrich_dimensions(spark, sf_small))
        assert "InMemoryTableScan" in text
    finally:
        datamart.release_fact(spark, sf_small)
    assert "InMemoryTableScan" not in plan(datamart.pos_enrich_dimensions(spark, sf_small))


def test_daily_revenue_needs_no_distinct_expansion(spark, sf_small, no_automatic_broadcast):
    df = retail.daily_revenue_of(read_table(spark, sf_small, "shop_orders"),
                                 read_table(spark, sf_small, "order_items"))
    text = plan(df)
    assert "Expand" not in text
    assert text.count("Exchange hashpartitioning") == 3  # items by order, orders by order, dates


def test_datamart_moves_no_fact_rows(spark, sf_small, no_automatic_broadcast):
    offers, dayparts, calendar = datamart._dims(spark, sf_small)
    df = datamart.offer_datamart_of(read_table(spark, sf_small, "pos_sales"), offers, dayparts, calendar)
    assert "Exchange hashpartitioning" not in plan(df)


def test_per_key_picks_use_aggregates_not_windows(spark, sf_small):
    from kestrel.operators.relational import merge_delta
    staff = feed.staff_records(read_table(spark, sf_small, "feed_messages").where(F.col("topic") == "staff"))
    merged = merge_delta(staff.where(F.col("msg_offset") < 100), staff.where(F.col("msg_offset") >= 100), "id",
                         ["arrival_ts", "msg_offset", "name", "salary"])
    for df in (merged, retail.top_customer_per_day(spark, sf_small), retail.largest_order(spark, sf_small)):
        text = plan(df)
        # max over a struct plans as a sort-based aggregate, still combined per partition first
        assert "Window" not in text and "partial_max(struct(" in text
