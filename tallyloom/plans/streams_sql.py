"""DuckDB SQL reference queries for the streaming job results after all input is processed."""

from tallyloom.plans.inputs_sql import DAILY_PEAKS, READINGS, WORDS

RUNNING_WORD_COUNT = f"""WITH {WORDS}
SELECT word, count(*) AS count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM words GROUP BY word"""

WINDOW_TOP_WORDS = f"""WITH {WORDS},
windowed AS (
    SELECT date_trunc('week', arrived_at)::DATE - unnest([0, 7]) AS window_start, word
    FROM words WHERE arrived_at IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS count
FROM windowed GROUP BY window_start, word QUALIFY place <= 20"""

FEED_SESSIONS = """
WITH gaps AS (
    SELECT feed, arrived_at, count(*) AS n,
           arrived_at > lag(arrived_at) OVER in_order + INTERVAL 12 HOURS AS after_gap
    FROM reading_lines WHERE arrived_at IS NOT NULL GROUP BY feed, arrived_at
    WINDOW in_order AS (PARTITION BY feed ORDER BY arrived_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY feed ORDER BY arrived_at) AS nth FROM gaps
)
SELECT feed, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, sum(n)::BIGINT AS n_lines
FROM numbered GROUP BY feed, nth"""

INGESTED_READINGS = f"""WITH {READINGS}
SELECT DISTINCT line_id, observed_on, city_code, location, temperature FROM readings"""

RANKED_HOTTEST_DAYS = f"""WITH {DAILY_PEAKS}
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY temperature DESC, day)::INT AS place,
       day, location, temperature
FROM daily_peaks QUALIFY place <= 2"""

CITY_DAILY_SUMMARY = f"""WITH {READINGS},
once AS (
    SELECT DISTINCT *, coalesce(arrived_at < observed_on + INTERVAL 96 HOURS, false) AS on_time FROM readings
)
SELECT city_code, observed_on, count(*) FILTER (on_time) AS n_on_time,
       count(*) FILTER (NOT on_time) AS n_late,
       min(temperature) FILTER (on_time) AS min_temperature,
       max(temperature) FILTER (on_time) AS max_temperature,
       avg(temperature) FILTER (on_time) AS mean_temperature
FROM once GROUP BY city_code, observed_on"""

# All readings that could trigger a city's daily alert; which one does depends on micro-batch boundaries.
ALERTING_READINGS = f"""WITH {READINGS}
SELECT DISTINCT city_code, observed_on, location, line_id, temperature
FROM readings WHERE temperature >= 35"""
