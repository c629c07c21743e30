"""The named jobs of the library, for the command line and for callers that
pick a job by name."""

from __future__ import annotations

from kestrel.plans import (custom, customers, datamart, documents, feed, formats, layouts, markets, products, retail,
                           stores, streams, weblog)

JOBS = {
    # shop orders and items
    "daily_revenue": retail.daily_revenue,
    "top_customer_per_day": retail.top_customer_per_day,
    "large_orders_by_status": retail.large_orders_by_status,
    "largest_order": retail.largest_order,
    "average_order_value": retail.average_order_value,
    "order_item_profile": retail.order_item_profile,
    "integer_mean_quantity_by_product": retail.integer_mean_quantity_by_product,
    "order_status_counts": retail.order_status_counts,
    "flagged_orders": retail.flagged_orders,
    "order_items_joined": retail.order_items_joined,
    "earliest_orders": retail.earliest_orders,
    "orders_preview": retail.orders_preview,
    "order_labels": retail.order_labels,
    "order_calendar_fields": retail.order_calendar_fields,
    "sql_over_registered_tables": retail.sql_over_registered_tables,
    "revenue_snapshot": retail.revenue_snapshot,
    "orders_pipe_export": retail.orders_pipe_export,
    "orders_daily_append": retail.orders_daily_append,
    "orders_of_customer": retail.orders_of_customer,
    "category_revenue": retail.category_revenue,
    "customer_revenue": retail.customer_revenue,
    "products_bought_together": customers.products_bought_together,
    "customer_retention": customers.customer_retention,
    # product catalogue
    "rank_products_in_category": products.rank_products_in_category,
    "category_price_lists": products.category_price_lists,
    "category_product_ids": products.category_product_ids,
    "category_price_histogram": products.category_price_histogram,
    "top_products_by_price": products.top_products_by_price,
    "products_sorted_by_price": products.products_sorted_by_price,
    "products_in_price_range": products.products_in_price_range,
    "products_name_contains": products.products_name_contains,
    "products_name_like": products.products_name_like,
    "products_csv_export": products.products_csv_export,
    "products_by_file_query": products.products_by_file_query,
    # point-of-sale datamart
    "offer_datamart": datamart.offer_datamart,
    "offer_sales_by_weekday_daypart": datamart.offer_sales_by_weekday_daypart,
    "pos_enrich_dimensions": datamart.pos_enrich_dimensions,
    "store_include_match": datamart.store_include_match,
    "pos_fill_measures": datamart.pos_fill_measures,
    "pos_distinct_lines": datamart.pos_distinct_lines,
    "datamart_projection": datamart.datamart_projection,
    "pos_lines_by_store_hash": datamart.pos_lines_by_store_hash,
    "store_sales_ranking": datamart.store_sales_ranking,
    "store_day_service_extract": stores.store_day_service_extract,
    "offer_order_value_lift": stores.offer_order_value_lift,
    "order_channel_mix": stores.order_channel_mix,
    # auctions and stock quotes
    "auction_bid_stats": markets.auction_bid_stats,
    "auction_max_bid": markets.auction_max_bid,
    "bids_over_price": markets.bids_over_price,
    "item_auction_summary": markets.item_auction_summary,
    "stock_max_close": markets.stock_max_close,
    "heavy_trades_with_company": markets.heavy_trades_with_company,
    "jdbc_stock_append": markets.jdbc_stock_append,
    "per_partition_writer": markets.per_partition_writer,
    "bidder_activity": markets.bidder_activity,
    "stock_trading_range": markets.stock_trading_range,
    "industry_monthly_returns": markets.industry_monthly_returns,
    # message feed
    "word_count": feed.word_count,
    "word_count_without_stopwords": feed.word_count_without_stopwords,
    "frequent_word_chars": feed.frequent_word_chars,
    "text_size": feed.text_size,
    "tokenize_posts": feed.tokenize_posts,
    "staff_day_history": feed.staff_day_history,
    "drop_header_and_blanks": feed.drop_header_and_blanks,
    "staff_fields": feed.staff_fields,
    "staff_merge_delta": feed.staff_merge_delta,
    "staff_activity_span": feed.staff_activity_span,
    "publish_staff_records": feed.publish_staff_records,
    "staff_sequence_file_round_trip": feed.staff_sequence_file_round_trip,
    "message_date_parts": feed.message_date_parts,
    "period_labels": feed.period_labels,
    "relative_periods": feed.relative_periods,
    "feed_json_round_trip": feed.feed_json_round_trip,
    "staff_version_history": feed.staff_version_history,
    # person documents
    "person_address_csv_export": documents.person_address_csv_export,
    # web log
    "site_visits": weblog.site_visits,
    "stream_site_traffic": weblog.stream_site_traffic,
    # caller-supplied functions
    "custom_two_phase_mean": custom.custom_two_phase_mean,
    "custom_tokenizer": custom.custom_tokenizer,
    "custom_partition_extremes": custom.custom_partition_extremes,
    "custom_group_histogram": custom.custom_group_histogram,
    # layout and formats
    "orders_by_customer_rule": layouts.orders_by_customer_rule,
    "partition_profile": layouts.partition_profile_of_rule,
    "overwrite_output": formats.overwrite_output,
    "daypart_key_value_output": formats.daypart_key_value_output,
    "serialized_records_round_trip": formats.serialized_records_round_trip,
    # streams
    "stream_topic_source": streams.stream_topic_source,
    "stream_error_filter": streams.stream_error_filter,
    "stream_relay_prefixed": streams.stream_relay_prefixed,
    "stream_to_console": streams.stream_to_console,
    "stream_archive_files": streams.stream_archive_files,
    "stream_staff_upsert": streams.stream_staff_upsert,
    "stream_fan_out": streams.stream_fan_out,
    "stream_batch_word_count": streams.stream_batch_word_count,
    "stream_running_word_count": streams.stream_running_word_count,
    "stream_sliding_count": streams.stream_sliding_count,
    "stream_long_window_count": streams.stream_long_window_count,
    "stream_trending_tags": streams.stream_trending_tags,
    "stream_add_baseline": streams.stream_add_baseline,
    "stream_batch_stats": streams.stream_batch_stats,
}
