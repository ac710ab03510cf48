"""Every batch query equals its reference SQL (DuckDB) on the landed logs."""

from __future__ import annotations

import pytest

from tests import oracle
from viewstream.plans import (affinity, audience, catalog, categories, erasure, inputs, leaderboards, phrases, publish,
                              raw, sessions, trends, visits, windows, words)

CASES = {
    "word_count": (words.word_count_from_logs, words.WORD_COUNT_SQL),
    "trending_products": (trends.trending_products_from_logs, trends.TRENDING_PRODUCTS_SQL),
    "book_words": (words.book_words_from_logs, words.BOOK_WORDS_SQL),
    "word_count_with_empty_word": (words.word_count_with_empty_word_from_logs,
                                   words.WORD_COUNT_WITH_EMPTY_WORD_SQL),
    "word_count_history": (words.word_count_history_from_logs, words.WORD_COUNT_HISTORY_SQL),
    "category_count": (categories.category_count_from_logs, categories.CATEGORY_COUNT_SQL),
    "product_view_counts": (categories.product_view_counts_from_logs, categories.PRODUCT_VIEW_COUNTS_SQL),
    "enriched_product_counts": (categories.enriched_product_counts_from_logs,
                                categories.ENRICHED_PRODUCT_COUNTS_SQL),
    "views_with_category": (categories.views_with_category_from_logs, categories.VIEWS_WITH_CATEGORY_SQL),
    "orphan_views": (categories.orphan_views_from_logs, categories.ORPHAN_VIEWS_SQL),
    "views_with_category_asof": (categories.views_with_category_asof_from_logs,
                                 categories.VIEWS_WITH_CATEGORY_ASOF_SQL),
    "category_count_asof": (categories.category_count_asof_from_logs, categories.CATEGORY_COUNT_ASOF_SQL),
    "category_count_history": (categories.category_count_history_from_logs,
                               categories.CATEGORY_COUNT_HISTORY_SQL),
    "product_count_history": (categories.product_count_history_from_logs,
                              categories.PRODUCT_COUNT_HISTORY_SQL),
    "category_count_documents": (categories.category_count_documents_from_logs,
                                 categories.CATEGORY_COUNT_DOCUMENTS_SQL),
    "category_top_products": (leaderboards.category_top_products_from_logs,
                              leaderboards.CATEGORY_TOP_PRODUCTS_SQL),
    "category_top_products_collapsed": (leaderboards.category_top_products_collapsed_from_logs,
                                        leaderboards.CATEGORY_TOP_PRODUCTS_COLLAPSED_SQL),
    "category_top_products_nested": (leaderboards.category_top_products_nested_from_logs,
                                     leaderboards.CATEGORY_TOP_PRODUCTS_NESTED_SQL),
    "daily_category_leaderboards": (leaderboards.daily_category_leaderboards_from_logs,
                                    leaderboards.DAILY_CATEGORY_LEADERBOARDS_SQL),
    "product_window_counts": (windows.product_window_counts_from_logs, windows.PRODUCT_WINDOW_COUNTS_SQL),
    "closed_product_windows": (windows.closed_product_windows_from_logs, windows.CLOSED_PRODUCT_WINDOWS_SQL),
    "product_best_window": (windows.product_best_window_from_logs, windows.PRODUCT_BEST_WINDOW_SQL),
    "product_best_window_all": (windows.product_best_window_all_from_logs, windows.PRODUCT_BEST_WINDOW_ALL_SQL),
    "late_views": (windows.late_views_from_logs, windows.LATE_VIEWS_SQL),
    "product_best_window_ontime": (windows.product_best_window_ontime_from_logs,
                                   windows.PRODUCT_BEST_WINDOW_ONTIME_SQL),
    "best_window_documents": (windows.best_window_documents_from_logs, windows.BEST_WINDOW_DOCUMENTS_SQL),
    "unique_product_views": (sessions.unique_product_views_from_logs, sessions.UNIQUE_PRODUCT_VIEWS_SQL),
    "unique_product_views_day_gap": (sessions.unique_product_views_day_gap_from_logs,
                                     sessions.UNIQUE_PRODUCT_VIEWS_DAY_GAP_SQL),
    "view_sessions": (sessions.view_sessions_from_logs, sessions.VIEW_SESSIONS_SQL),
    "unique_view_counts": (sessions.unique_view_counts_from_logs, sessions.UNIQUE_VIEW_COUNTS_SQL),
    "unique_views_per_category": (sessions.unique_views_per_category_from_logs,
                                  sessions.UNIQUE_VIEWS_PER_CATEGORY_SQL),
    "unique_product_views_ontime": (sessions.unique_product_views_ontime_from_logs,
                                    sessions.UNIQUE_PRODUCT_VIEWS_ONTIME_SQL),
    "current_products": (catalog.current_products_from_logs, catalog.CURRENT_PRODUCTS_SQL),
    "current_shoppers": (catalog.current_shoppers_from_logs, catalog.CURRENT_SHOPPERS_SQL),
    "product_versions": (catalog.product_versions_from_logs, catalog.PRODUCT_VERSIONS_SQL),
    "clean_views": (inputs.clean_views_from_logs, inputs.CLEAN_VIEWS_SQL),
    "decode_view_records": (raw.decode_view_records_from_logs, raw.DECODE_VIEW_RECORDS_SQL),
    "decode_product_records": (raw.decode_product_records_from_logs, raw.DECODE_PRODUCT_RECORDS_SQL),
    "decode_user_records": (raw.decode_user_records_from_logs, raw.DECODE_USER_RECORDS_SQL),
    "quarantine_report": (raw.quarantine_report_from_logs, raw.QUARANTINE_REPORT_SQL),
    "topic_offset_summary": (raw.topic_offset_summary_from_logs, raw.TOPIC_OFFSET_SUMMARY_SQL),
    "product_index_from_raw": (raw.product_index_from_raw_from_logs, raw.PRODUCT_INDEX_FROM_RAW_SQL),
    "category_count_from_raw": (raw.category_count_from_raw_from_logs, raw.CATEGORY_COUNT_FROM_RAW_SQL),
    "publish_views": (publish.publish_views_from_logs, publish.PUBLISH_VIEWS_SQL),
    "publish_products": (publish.publish_products_from_logs, publish.PUBLISH_PRODUCTS_SQL),
    "publish_shoppers": (publish.publish_shoppers_from_logs, publish.PUBLISH_SHOPPERS_SQL),
    "publish_books": (publish.publish_books_from_logs, publish.PUBLISH_BOOKS_SQL),
    "book_keywords": (words.book_keywords_from_logs, words.BOOK_KEYWORDS_SQL),
    "also_viewed_products": (affinity.also_viewed_products_from_logs, affinity.ALSO_VIEWED_PRODUCTS_SQL),
    "shopper_recommendations": (affinity.shopper_recommendations_from_logs, affinity.SHOPPER_RECOMMENDATIONS_SQL),
    "shopper_retention": (audience.shopper_retention_from_logs, audience.SHOPPER_RETENTION_SQL),
    "category_flow": (visits.category_flow_from_logs, visits.CATEGORY_FLOW_SQL),
    "book_phrases": (phrases.book_phrases_from_logs, phrases.BOOK_PHRASES_SQL),
    "erase_deleted_shoppers": (erasure.erase_deleted_shoppers_from_logs, erasure.ERASE_DELETED_SHOPPERS_SQL),
    "view_archive": (publish.view_archive_from_logs, publish.VIEW_ARCHIVE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folders, scale, name):
    if scale not in folders:
        pytest.skip(f"no {scale} tables")
    query, sql = CASES[name]
    problem = oracle.diff(query(spark, folders[scale]), folders[scale], sql)
    assert problem is None, problem


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_from_sketches_is_close_to_the_exact_numbers(spark, folders, scale):
    if scale not in folders:
        pytest.skip(f"no {scale} tables")
    _, found = oracle.spark_rows(audience.category_reach_from_logs(spark, folders[scale]))
    _, exact = oracle.duck_rows(folders[scale], audience.CATEGORY_REACH_SQL)
    assert [r[:2] for r in found] == [r[:2] for r in exact]
    assert all(abs(a - b) <= 0.05 * b for (*_, a), (*_, b) in zip(found, exact, strict=True))
