"""Every analysis that has an equivalent DuckDB SQL statement returns exactly its rows (as a multiset),
on the smallest tables and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from eventlens.plans import ads, archive, clicks, marketing, messages, payments, sensors, streams, text
from tests.conftest import duck, rows_of, sql_columns, sql_rows

CASES = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "word_count_running": (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    "tokenize_lines": (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    "word_count_window_3": (text.word_count_window_3, text.WORD_COUNT_WINDOW_3_SQL),
    "word_session_counts": (text.word_session_counts, text.WORD_SESSION_COUNTS_SQL),
    "page_views": (clicks.page_views, clicks.PAGE_VIEWS_SQL),
    "unique_visitors": (clicks.unique_visitors, clicks.UNIQUE_VISITORS_SQL),
    "hourly_page_views": (clicks.hourly_page_views, clicks.HOURLY_PAGE_VIEWS_SQL),
    "hourly_unique_visitors": (clicks.hourly_unique_visitors, clicks.HOURLY_UNIQUE_VISITORS_SQL),
    "hourly_behavior_counts": (clicks.hourly_behavior_counts, clicks.HOURLY_BEHAVIOR_COUNTS_SQL),
    "page_views_running": (clicks.page_views_running, clicks.PAGE_VIEWS_RUNNING_SQL),
    "unique_visitors_running": (clicks.unique_visitors_running, clicks.UNIQUE_VISITORS_RUNNING_SQL),
    "user_behavior_sessions": (clicks.user_behavior_sessions, clicks.USER_BEHAVIOR_SESSIONS_SQL),
    "cart_buy_match_once": (clicks.cart_buy_match_once, clicks.CART_BUY_MATCH_ONCE_SQL),
    "downloads_by_channel": (marketing.downloads_by_channel, marketing.DOWNLOADS_BY_CHANNEL_SQL),
    "behavior_counts": (marketing.behavior_counts, marketing.BEHAVIOR_COUNTS_SQL),
    "marketing_channel_behavior_counts": (marketing.marketing_channel_behavior_counts, marketing.MARKETING_CHANNEL_BEHAVIOR_COUNTS_SQL),
    "marketing_offset_source": (marketing.marketing_offset_source, marketing.MARKETING_OFFSET_SOURCE_SQL),
    "ad_clicks_by_province": (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    "ad_clicks_by_province_hourly": (ads.ad_clicks_by_province_hourly, ads.AD_CLICKS_BY_PROVINCE_HOURLY_SQL),
    "order_reconciliation": (payments.order_reconciliation, payments.ORDER_RECONCILIATION_SQL),
    "order_reconciliation_stream_replay": (streams.order_reconciliation_stream_replay, payments.ORDER_RECONCILIATION_SQL),
    "reconciliation_unmatched": (payments.reconciliation_unmatched, payments.RECONCILIATION_UNMATCHED_SQL),
    "reconciliation_summary_by_channel": (payments.reconciliation_summary_by_channel, payments.RECONCILIATION_SUMMARY_BY_CHANNEL_SQL),
    "order_receipt_inner_join": (payments.order_receipt_inner_join, payments.ORDER_RECEIPT_INNER_JOIN_SQL),
    "sensor_level_labels": (sensors.sensor_level_labels, sensors.SENSOR_LEVEL_LABELS_SQL),
    "sensor_select_alarm": (sensors.sensor_select_alarm, sensors.SENSOR_SELECT_ALARM_SQL),
    "sensor_high_side_output": (sensors.sensor_high_side_output, sensors.SENSOR_HIGH_SIDE_OUTPUT_SQL),
    "sensor_keyed_format": (sensors.sensor_keyed_format, sensors.SENSOR_KEYED_FORMAT_SQL),
    "sensor_lines_to_topic": (sensors.sensor_lines_to_topic, sensors.SENSOR_LINES_TO_TOPIC_SQL),
    "sensor_rows_to_database": (sensors.sensor_rows_to_database, sensors.SENSOR_ROWS_TO_DATABASE_SQL),
    "sensor_key_colocation": (sensors.sensor_key_colocation, sensors.SENSOR_KEY_COLOCATION_SQL),
    "random_rebalance": (sensors.sensor_random_rebalance, sensors.RANDOM_REBALANCE_SQL),
    "sensor_vc_total": (sensors.sensor_vc_total, sensors.SENSOR_VC_TOTAL_SQL),
    "sensor_count_total_by_level": (sensors.sensor_count_total_by_level, sensors.SENSOR_COUNT_TOTAL_BY_LEVEL_SQL),
    "sensor_tumbling_5s": (sensors.sensor_tumbling_5s, sensors.SENSOR_TUMBLING_5S_SQL),
    "sensor_processing_time_10s": (sensors.sensor_processing_time_10s, sensors.SENSOR_PROCESSING_TIME_10S_SQL),
    "sensor_sliding_5s_1s": (sensors.sensor_sliding_5s_1s, sensors.SENSOR_SLIDING_5S_1S_SQL),
    "sensor_hourly_level_summary": (sensors.sensor_hourly_level_summary, sensors.SENSOR_HOURLY_LEVEL_SUMMARY_SQL),
    "sensor_window_rows": (sensors.sensor_window_rows, sensors.SENSOR_WINDOW_ROWS_SQL),
    "sensor_early_firing": (sensors.sensor_early_firing, sensors.SENSOR_EARLY_FIRING_SQL),
    "sensor_running_sum": (sensors.sensor_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    "sensor_running_min": (sensors.sensor_running_min, sensors.SENSOR_RUNNING_MIN_SQL),
    "sensor_running_max": (sensors.sensor_running_max, sensors.SENSOR_RUNNING_MAX_SQL),
    "sensor_running_min_by": (sensors.sensor_running_min_by, sensors.SENSOR_RUNNING_MIN_BY_SQL),
    "sensor_running_user_fold": (sensors.sensor_running_user_fold, sensors.SENSOR_RUNNING_USER_FOLD_SQL),
    "sensor_window_user_aggregate": (sensors.sensor_window_user_aggregate, sensors.SENSOR_WINDOW_USER_AGGREGATE_SQL),
    "sensor_running_reduce": (sensors.sensor_running_reduce, sensors.SENSOR_RUNNING_REDUCE_SQL),
    "sensor_count_window_3": (sensors.sensor_count_window_3, sensors.SENSOR_COUNT_WINDOW_3_SQL),
    "sensor_sliding_count_3_2": (sensors.sensor_sliding_count_3_2, sensors.SENSOR_SLIDING_COUNT_3_2_SQL),
    "sensor_latest_state_upsert": (sensors.sensor_latest_state_upsert, sensors.SENSOR_LATEST_STATE_UPSERT_SQL),
    "rising_level_alarm": (sensors.rising_level_alarm, sensors.RISING_LEVEL_ALARM_SQL),
    "sensor_alarm_level_runs": (sensors.sensor_alarm_level_runs, sensors.SENSOR_ALARM_LEVEL_RUNS_SQL),
    "sensor_tumbling_5s_stream": (streams.sensor_tumbling_5s_stream, sensors.SENSOR_TUMBLING_5S_SQL),
    "lateness_audit_ascending": (sensors.lateness_audit_ascending, sensors.LATENESS_AUDIT_ASCENDING_SQL),
    "lateness_audit_bounded": (sensors.lateness_audit_bounded, sensors.LATENESS_AUDIT_BOUNDED_SQL),
    "lateness_audit_zero_delay": (sensors.lateness_audit_zero_delay, sensors.LATENESS_AUDIT_ZERO_DELAY_SQL),
    "tumbling_allowed_lateness": (sensors.tumbling_allowed_lateness, sensors.TUMBLING_ALLOWED_LATENESS_SQL),
    "tumbling_allowed_lateness_stream": (streams.tumbling_allowed_lateness_stream, sensors.TUMBLING_ALLOWED_LATENESS_SQL),
    "sensor_live_windows": (streams.sensor_live_windows, streams.SENSOR_LIVE_WINDOWS_SQL),
    "trending_items": (clicks.trending_items, clicks.TRENDING_ITEMS_SQL),
    "daily_purchase_funnel": (clicks.daily_purchase_funnel, clicks.DAILY_PURCHASE_FUNNEL_SQL),
    "visitor_retention": (clicks.visitor_retention, clicks.VISITOR_RETENTION_SQL),
    "install_attribution": (marketing.install_attribution, marketing.INSTALL_ATTRIBUTION_SQL),
    "order_settlement_status": (payments.order_settlement_status, payments.ORDER_SETTLEMENT_STATUS_SQL),
    "ad_click_fraud_filter": (ads.ad_click_fraud_filter, ads.AD_CLICK_FRAUD_FILTER_SQL),
    "landing_hourly_report": (messages.landing_hourly_report, messages.LANDING_HOURLY_REPORT_SQL),
    "daily_event_archive": (archive.daily_event_archive, archive.DAILY_EVENT_ARCHIVE_SQL),
    "relay_clean_messages": (streams.relay_clean_messages, streams.RELAY_CLEAN_MESSAGES_SQL),
    "sensor_window_watermark_report": (sensors.sensor_window_watermark_report, sensors.SENSOR_WINDOW_WATERMARK_REPORT_SQL),
    "flatten_landing_records": (messages.flatten_landing_records, messages.FLATTEN_LANDING_RECORDS_SQL),
    "page_view_lines_count": (messages.page_view_lines_count, messages.PAGE_VIEW_LINES_COUNT_SQL),
    "topic_lines_source": (messages.topic_lines_source, messages.TOPIC_LINES_SOURCE_SQL),
    "merge_event_feeds": (messages.merge_event_feeds, messages.MERGE_EVENT_FEEDS_SQL),
    "parse_sensor_messages": (messages.parse_sensor_messages, messages.PARSE_SENSOR_MESSAGES_SQL),
    "parse_behavior_messages": (messages.parse_behavior_messages, messages.PARSE_BEHAVIOR_MESSAGES_SQL),
    "parse_ad_click_messages": (messages.parse_ad_click_messages, messages.PARSE_AD_CLICK_MESSAGES_SQL),
    "parse_order_messages": (messages.parse_order_messages, messages.PARSE_ORDER_MESSAGES_SQL),
    "parse_receipt_messages": (messages.parse_receipt_messages, messages.PARSE_RECEIPT_MESSAGES_SQL),
    "union_sensor_sources": (messages.union_sensor_sources, messages.UNION_SENSOR_SOURCES_SQL),
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    fn, sql = CASES[name]
    con = duck(tables_dir)
    df = fn(spark, tables_dir)
    assert df.columns == sql_columns(con, sql)
    assert rows_of(df) == sql_rows(con, sql)
