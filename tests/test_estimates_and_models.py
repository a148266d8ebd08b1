"""Tests that compare sketches with exact values, and trained models with held-out or synthetic ground truth."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.corpus.sketches import approx_frequent_words
from tallyloom.corpus.topics import file_topics
from tallyloom.plans import (
    corpus,
    corpus_sql,
    friends,
    friends_sql,
    inputs,
    weather,
    weather_sql,
)
from tallyloom.weather.clusters import city_climate_clusters
from tallyloom.weather.forecast import next_day_peak_forecast
from tests.support import (
    assert_same_rows,
    create_lines_df,
    fetch_sql_rows,
    create_table_df,
)


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    n_positive = sum(labels)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def assert_frequent_words_within_bounds(rows, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        row.word for row in rows
    }
    for row in rows:
        assert row.n_words == total
        assert counts[row.word] >= total / 2000
        assert abs(row.estimated_count - counts[row.word]) <= total / 2000


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    exact = {
        row[:4]: row[4] for row in fetch_sql_rows(tables, corpus_sql.VOCABULARY_SIZE)
    }
    estimated = {
        row[:4]: row[4]
        for row in corpus.approx_vocabulary_size(spark, tables).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_frequent_words_are_within_error_bounds(spark, tables):
    rows = corpus.approx_frequent_words(spark, tables).collect()
    assert_frequent_words_within_bounds(
        rows, dict(fetch_sql_rows(tables, corpus_sql.WORD_COUNT))
    )


def test_frequent_words_are_within_error_bounds_with_long_tail(spark):
    counts = {"common": 60_000, "borderline": 200, "scarce": 99} | {
        f"r{n}": 1 for n in range(139_701)
    }
    occurrences = [word for word, count in counts.items() for _ in range(count)]
    lines = [
        " ".join(occurrences[start : start + 100])
        for start in range(0, len(occurrences), 100)
    ]
    assert_frequent_words_within_bounds(
        approx_frequent_words(create_lines_df(spark, lines)).collect(), counts
    )


def test_topic_weights_sum_to_one_for_every_file(spark, tables):
    totals = defaultdict(float)
    for row in corpus.file_topics(spark, tables).collect():
        assert 0 <= row.weight <= 1
        totals[row.folder, row.file_name] += row.weight
    files = {row[1:3] for row in fetch_sql_rows(tables, corpus_sql.INVERTED_INDEX)}
    assert totals == pytest.approx(dict.fromkeys(files, 1))


def test_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    topic_names = ["sea", "farm", "city"]
    rows = [
        (
            n,
            topic,
            f"file{n}",
            None,
            " ".join(f"the {topic}{rng.randrange(25)}" for _ in range(60)),
        )
        for n, topic in enumerate(topic_names * 30)
    ]
    dominant_topics = (
        file_topics(create_table_df(spark, "text_lines", rows), n_topics=3)
        .where("weight > 0.8")
        .collect()
    )
    assert len(dominant_topics) == len(rows)
    assert all(
        term.startswith(row.folder)
        for row in dominant_topics
        for term in row.top_terms.split()
    )


def test_recovers_topic_with_low_document_frequency_terms(spark):
    rng = random.Random(3)
    texts = [
        ("wide", " ".join(f"wide{n}" for n in rng.sample(range(6000), 1500)))
        for _ in range(100)
    ]
    texts += [
        ("niche", " ".join(f"niche{rng.randrange(20)}" for _ in range(3000)))
        for _ in range(6)
    ]
    rows = [(n, topic, f"file{n}", None, text) for n, (topic, text) in enumerate(texts)]
    topics = file_topics(create_table_df(spark, "text_lines", rows), n_topics=3)
    dominant_topics = topics.where("folder = 'niche' AND weight > 0.8").collect()
    assert len(dominant_topics) == 6
    assert all(
        term.startswith("niche")
        for row in dominant_topics
        for term in row.top_terms.split()
    )


def test_every_city_is_assigned_to_nearest_centroid(spark, tables):
    rows = weather.city_climate_clusters(spark, tables).collect()
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(tables, weather_sql.CITY_PROFILES)
    )
    n_clusters = min(6, len({row[1:5] for row in rows}))
    assert {row.cluster for row in rows} == set(range(n_clusters))
    centroids = [
        np.mean([row[1:5] for row in rows if row.cluster == n], axis=0)
        for n in range(n_clusters)
    ]
    for row in rows:
        distances = np.linalg.norm(np.subtract(centroids, row[1:5]), axis=1)
        assert distances[row.cluster] <= distances.min() + 0.01


def test_duplicate_profiles_reduce_cluster_count(spark):
    quarters = [date(2024, month, 1) for month in (1, 4, 7, 10)]
    rows = [(str(city), day, 10 * (city % 2)) for city in range(9) for day in quarters]
    peaks = spark.createDataFrame(rows, "city_code string, observed_on date, peak int")
    assert {
        (row.q1_peak, row.cluster) for row in city_climate_clusters(peaks).collect()
    } == {(0, 0), (10, 1)}


def test_forecasts_next_day_for_every_observed_day(spark, tables):
    rows = weather.next_day_peak_forecast(spark, tables).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(tables, weather_sql.FORECAST_DAYS)
    )
    assert np.isfinite([row.forecast for row in rows]).all()


def test_forecast_beats_persistence_baseline_without_data_leakage(spark, sample_tables):
    peaks = inputs.peaks(spark, sample_tables)
    forecasts = next_day_peak_forecast(peaks, "2024-01-01")
    errors = forecasts.selectExpr(
        "avg(pow(forecast - peak, 2))", "avg(pow(previous_peak - peak, 2))"
    ).first()
    assert errors[0] < errors[1]

    is_future = (F.col("observed_on") >= "2024-06-01").cast("int")
    perturbed_forecasts = next_day_peak_forecast(
        peaks.withColumn("peak", F.col("peak") + 9 * is_future), "2024-01-01"
    )
    expected, actual = (
        df.where("observed_on <= '2024-06-01'").drop("peak")
        for df in (forecasts, perturbed_forecasts)
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_forecast_beats_persistence_baseline_with_cold_outlier_city(spark):
    rng, rows = random.Random(4), []
    for city, (mean, amplitude, noise_std) in enumerate(
        [(27, 3, 1)] * 9 + [(-8, 30, 3)]
    ):
        anomaly = 0
        for day in pd.date_range("2021-01-01", "2024-12-31"):
            anomaly = 0.9 * anomaly + rng.gauss(0, noise_std)
            rows.append(
                (
                    str(city),
                    day.date(),
                    round(mean - amplitude * np.cos(day.dayofyear / 58.13) + anomaly),
                )
            )
    peaks = spark.createDataFrame(rows, "city_code string, observed_on date, peak int")
    forecasts = next_day_peak_forecast(peaks, "2024-01-01")
    errors = forecasts.selectExpr(
        "avg(pow(forecast - peak, 2))", "avg(pow(previous_peak - peak, 2))"
    ).first()
    assert errors[0] < errors[1]


def test_link_prediction_scores_every_candidate_pair(spark, tables):
    rows = friends.friend_link_prediction(spark, tables).collect()
    expected = fetch_sql_rows(tables, friends_sql.OPEN_SUGGESTIONS)
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in expected])
    assert all(0 <= row.score <= 1 for row in rows)


def test_link_prediction_auc_beats_shared_lists_baseline(spark, sample_tables):
    labels_by_pair = {
        row[:2]: row[3]
        for row in fetch_sql_rows(sample_tables, friends_sql.OPEN_SUGGESTIONS)
    }
    rows = friends.friend_link_prediction(spark, sample_tables).collect()
    labels = [labels_by_pair[row[:2]] for row in rows]
    model_auc = compute_roc_auc([row.score for row in rows], labels)
    assert model_auc > compute_roc_auc([row.shared_lists for row in rows], labels)
