"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from tallyloom.plans import (
    corpus,
    corpus_sql,
    friends,
    friends_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)
from tests.support import assert_matches_sql

QUERY_SQL_PAIRS = [
    (corpus.word_count, corpus_sql.WORD_COUNT),
    (corpus.word_count_merge, corpus_sql.WORD_COUNT_MERGE),
    (corpus.word_count_by_language, corpus_sql.WORD_COUNT_BY_LANGUAGE),
    (corpus.word_count_folded, corpus_sql.WORD_COUNT_FOLDED),
    (corpus.top_words_per_folder, corpus_sql.TOP_WORDS_PER_FOLDER),
    (corpus.word_frequency_ranks, corpus_sql.WORD_FREQUENCY_RANKS),
    (corpus.trending_words, corpus_sql.TRENDING_WORDS),
    (corpus.inverted_index, corpus_sql.INVERTED_INDEX),
    (corpus.phrase_search, corpus_sql.PHRASE_OCCURRENCES),
    (corpus.ranked_file_search, corpus_sql.RANKED_FILES),
    (corpus.file_keywords, corpus_sql.FILE_KEYWORDS),
    (corpus.word_collocations, corpus_sql.WORD_COLLOCATIONS),
    (corpus.frequent_word_pairs, corpus_sql.FREQUENT_WORD_PAIRS),
    (weather.monthly_first_days, weather_sql.MONTHLY_FIRST_DAYS),
    (weather.monthly_hottest_days, weather_sql.MONTHLY_HOTTEST_DAYS),
    (weather.city_monthly_hottest_days, weather_sql.CITY_MONTHLY_HOTTEST_DAYS),
    (weather.trusted_hottest_days, weather_sql.TRUSTED_HOTTEST_DAYS),
    (weather.write_by_year, weather_sql.READINGS_BY_YEAR),
    (weather.secondary_sort, weather_sql.SORTED_READINGS),
    (weather.quarantine_readings, weather_sql.QUARANTINED_READINGS),
    (weather.reading_file_gate, weather_sql.FILE_VERDICTS),
    (weather.feed_scorecard, weather_sql.FEED_SCORECARD),
    (weather.city_code_audit, weather_sql.CITY_CODE_AUDIT),
    (weather.daily_peak_upsert, weather_sql.DAILY_PEAK_OUTCOMES),
    (weather.reading_corrections_upsert, weather_sql.CORRECTED_READINGS),
    (weather.year_folder_backfill, weather_sql.YEAR_FOLDER_TOTALS),
    (weather.temperature_rollup, weather_sql.TEMPERATURE_ROLLUP),
    (weather.temperature_quantiles, weather_sql.TEMPERATURE_QUANTILES),
    (weather.temperature_outliers, weather_sql.TEMPERATURE_OUTLIERS),
    (weather.monthly_anomalies, weather_sql.MONTHLY_ANOMALIES),
    (weather.warming_trends, weather_sql.WARMING_TRENDS),
    (weather.record_days, weather_sql.RECORD_DAYS),
    (weather.heat_waves, weather_sql.HEAT_WAVES),
    (weather.reporting_gaps, weather_sql.REPORTING_GAPS),
    (weather.filled_daily_peaks, weather_sql.FILLED_DAILY_PEAKS),
    (weather.rolling_peaks, weather_sql.ROLLING_PEAKS),
    (weather.city_correlations, weather_sql.CITY_CORRELATIONS),
    (weather.city_seasonal_model, weather_sql.CITY_SEASONAL_MODEL),
    (friends.friend_recommendations, friends_sql.FRIEND_RECOMMENDATIONS),
    (friends.hub_limited_recommendations, friends_sql.HUB_LIMITED_RECOMMENDATIONS),
    (friends.top_recommendations, friends_sql.TOP_RECOMMENDATIONS),
    (friends.weighted_recommendations, friends_sql.WEIGHTED_RECOMMENDATIONS),
    (friends.friendship_edges, friends_sql.FRIENDSHIP_EDGES),
    (friends.adjacency_audit, friends_sql.ADJACENCY_AUDIT),
    (friends.repair_adjacency, friends_sql.REPAIRED_LISTS),
    (friends.pair_expansion_profile, friends_sql.PAIR_EXPANSION_PROFILE),
    (friends.friend_lists_upsert, friends_sql.CURRENT_FRIEND_LISTS),
    (friends.recommendations_refresh, friends_sql.RECOMMENDATION_CHANGES),
    (friends.friendship_history, friends_sql.FRIENDSHIP_HISTORY),
    (friends.friendship_churn, friends_sql.FRIENDSHIP_CHURN),
    (friends.recommendation_backtest, friends_sql.RECOMMENDATION_BACKTEST),
    (friends.similar_friend_lists, friends_sql.SIMILAR_FRIEND_LISTS),
    (friends.tie_strength, friends_sql.TIE_STRENGTH),
    (friends.clustering_coefficients, friends_sql.CLUSTERING_COEFFICIENTS),
    (friends.friend_communities, friends_sql.FRIEND_COMMUNITIES),
    (streams.stream_word_count, streams_sql.RUNNING_WORD_COUNT),
    (streams.stream_window_top_words, streams_sql.WINDOW_TOP_WORDS),
    (streams.stream_friend_recommendations, friends_sql.FRIEND_RECOMMENDATIONS),
    (streams.stream_feed_sessions, streams_sql.FEED_SESSIONS),
    (streams.stream_readings_ingest, streams_sql.INGESTED_READINGS),
    (streams.stream_monthly_hottest_days, streams_sql.RANKED_HOTTEST_DAYS),
    (streams.stream_city_daily_summary, streams_sql.CITY_DAILY_SUMMARY),
    (steps.read_lines, steps_sql.FILE_LINES),
    (steps.tokenize, steps_sql.LINE_WORDS),
    (steps.sum_by_key, steps_sql.WORD_TOTALS),
    (steps.sort_by_key, steps_sql.SORTED_COUNTS),
    (steps.write_key_values, steps_sql.PUBLISHED_COUNTS),
    (steps.read_dictionary, steps_sql.CITY_DICTIONARY),
    (steps.split_fields, steps_sql.READING_FIELDS),
    (steps.normalize_dates, steps_sql.READING_DATES),
    (steps.with_date_parts, steps_sql.READING_DATE_PARTS),
    (steps.cast_measure, steps_sql.READING_TEMPERATURES),
    (steps.filter_valid_readings, steps_sql.WELL_FORMED_READINGS),
    (steps.lookup_join, steps_sql.LOCATED_READINGS),
    (steps.daily_peak, steps_sql.DAILY_PEAK),
    (steps.first_n_per_group, steps_sql.RANKED_FIRST_DAYS),
    (steps.top_n_per_group, streams_sql.RANKED_HOTTEST_DAYS),
    (steps.write_result, steps_sql.DAILY_PEAK),
    (steps.parse_adjacency, steps_sql.ADJACENCY),
    (steps.canonical_pairs, steps_sql.LISTED_PAIRS),
    (steps.direct_pairs, steps_sql.DIRECT_PAIRS),
    (steps.candidate_pairs, steps_sql.CANDIDATE_PAIRS),
    (steps.tagged_pairs, steps_sql.TAGGED_PAIRS),
    (steps.sum_unless_direct, friends_sql.FRIEND_RECOMMENDATIONS),
    (steps.exclude_direct_pairs, friends_sql.FRIEND_RECOMMENDATIONS),
    (steps.format_keys, steps_sql.FORMATTED_KEYS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[pair[0].__name__ for pair in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)
