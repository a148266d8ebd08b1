"""Streaming jobs run on a full replay of an archived table. Each returns the result after the last batch."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import inputs
from tallyloom.sources.replay import as_stream
from tallyloom.streaming import friends, readings, sessions, words
from tallyloom.workspace import scratch_path


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a running word count with first-seen and last-seen timestamps."""
    job = words.RunningWordCount(spark, scratch_path(spark, "stream"))
    return job.catch_up(as_stream(spark, tables, "text_lines"))


def stream_window_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent words per two-week sliding window, starting each Monday."""
    job = words.WindowTopWords(spark, scratch_path(spark, "stream"))
    return job.catch_up(as_stream(spark, tables, "text_lines"))


def stream_friend_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain mutual-friend scores, retracting a pair once a direct friendship is seen."""
    job = friends.RunningRecommendations(spark, scratch_path(spark, "stream"))
    return job.catch_up(as_stream(spark, tables, "friend_lines"))


def stream_feed_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each feed's arrivals by inactivity gap."""
    job = sessions.FeedSessions(spark, scratch_path(spark, "stream"))
    return job.catch_up(as_stream(spark, tables, "reading_lines"))


def stream_readings_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest each valid reading exactly once."""
    return _run_on_readings(spark, tables, readings.ReadingsIngest)


def stream_monthly_hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    """Track each month's two hottest days, including late-arriving readings."""
    return _run_on_readings(spark, tables, readings.RunningHottestDays)


def stream_city_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize readings per city and day, counting those more than three days late separately."""
    return _run_on_readings(spark, tables, readings.CityDailySummary)


def stream_heat_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert per city and day with a reading of 35 degrees or more."""
    return _run_on_readings(spark, tables, readings.HeatAlerts)


def _run_on_readings(
    spark: SparkSession, tables: str, job_type: type[readings.ReadingsJob]
) -> DataFrame:
    job = job_type(spark, scratch_path(spark, "stream"), inputs.cities(spark, tables))
    return job.catch_up(as_stream(spark, tables, "reading_lines"))
