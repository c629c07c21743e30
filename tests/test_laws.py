"""Jobs whose result is not fixed row for row, checked by their laws or by a
brute-force version computed in Python from the same rows."""

from collections import Counter

from pyspark.sql import functions as F

from kestrel.plans import datamart, retail
from kestrel.sources.tables import read_table


def test_order_labels_match_brute_force(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        orders = read_table(spark, base, "shop_orders").collect()
        expected = {}
        for o in orders:
            texts = {k: None if o[k] is None else str(o[k]) for k in ("order_id", "customer_id", "status")}
            line = ", ".join(f"{k}: {'null' if v is None else v}" for k, v in texts.items())
            expected[o.order_id] = (line, texts)
        got = {r.order_id: (r.line, r.fields) for r in retail.order_labels(spark, base).collect()}
        assert got == expected


def test_preview_rows_exist_once(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        table = Counter(tuple(r) for r in read_table(spark, base, "shop_orders").collect())
        for n in (0, 5, 20, 10**9):
            rows = [tuple(r) for r in retail.orders_preview(spark, base, n).collect()]
            assert len(rows) == min(n, sum(table.values()))
            assert len({r[0] for r in rows}) == len(rows)
            assert all(r in table for r in rows)


def test_store_hash_keeps_stores_together_and_rows_whole(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        out = datamart.pos_lines_by_store_hash(spark, base, 50)
        per_store = out.groupBy("store_code").agg(F.count_distinct("partition").alias("p"),
                                                  F.min("partition").alias("lo"),
                                                  F.max("partition").alias("hi"))
        assert per_store.where((F.col("p") != 1) | (F.col("lo") < 0) | (F.col("hi") > 49)).count() == 0
        nulls = out.where(F.col("store_code").isNull()).select("partition").distinct().count()
        assert nulls <= 1
        fact = read_table(spark, base, "pos_sales").select("order_key", "line_seq", "store_code")
        assert Counter(tuple(r) for r in out.drop("partition").collect()) == Counter(
            tuple(r) for r in fact.collect())
