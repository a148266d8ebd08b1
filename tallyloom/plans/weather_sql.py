"""DuckDB SQL for the expected results of the weather queries."""

from tallyloom.plans.inputs_sql import CITY_PEAKS, DAILY_PEAKS, READINGS

_IN_FIRST_LOAD = "(arrived_at IS NULL OR arrived_at < '2024-07-01')"

MONTHLY_FIRST_DAYS = f"""WITH {DAILY_PEAKS}
SELECT year, month, day, location, temperature FROM daily_peaks
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY day) <= 2"""

MONTHLY_HOTTEST_DAYS = f"""WITH {DAILY_PEAKS}
SELECT year, month, day, location, temperature FROM daily_peaks
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY temperature DESC, day) <= 2"""

CITY_MONTHLY_HOTTEST_DAYS = f"""WITH {CITY_PEAKS}
SELECT city_code, year, month,
       row_number() OVER (PARTITION BY city_code, year, month ORDER BY peak DESC, day)::INT AS place,
       day, location, peak AS temperature
FROM peaks QUALIFY place <= 2"""

TRUSTED_HOTTEST_DAYS = f"""WITH {READINGS},
latest AS (
    SELECT * FROM readings QUALIFY row_number() OVER (
        PARTITION BY city_code, observed_at ORDER BY arrived_at DESC NULLS LAST, line_id DESC
    ) = 1
), seasons AS (
    SELECT city_code, month, count(*) AS n, list(temperature::BIGINT ORDER BY temperature) AS ascending
    FROM latest GROUP BY ALL
), quartiles AS (
    SELECT city_code, month, n, ascending[(n + 3) // 4] AS q1, ascending[(3 * n + 3) // 4] AS q3 FROM seasons
), days AS (
    SELECT * FROM latest JOIN quartiles USING (city_code, month)
    WHERE n < 20 OR temperature BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
    QUALIFY row_number() OVER (PARTITION BY observed_on ORDER BY temperature DESC, location) = 1
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY temperature DESC, day)::INT AS place,
       day, location, temperature
FROM days QUALIFY place <= 2"""

READINGS_BY_YEAR = f"WITH {READINGS} SELECT year, month, day, city_code, location, temperature FROM readings"

SORTED_READINGS = f"""WITH {READINGS}
SELECT row_number() OVER (ORDER BY observed_on, temperature DESC, location) AS position,
       year, month, day, location, temperature
FROM readings"""

QUARANTINED_READINGS = f"""WITH {READINGS}
SELECT line_id, feed, file_name, line, reason, reason <> 'bad_date' AS fatal
FROM classified WHERE reason IS NOT NULL"""

FILE_VERDICTS = f"""WITH {READINGS}
SELECT feed, file_name,
       count(*) FILTER (reason IS NULL) AS n_valid,
       count(*) FILTER (reason = 'bad_date') AS n_dropped,
       count(*) FILTER (reason <> 'bad_date') AS n_fatal,
       min(line_id) FILTER (reason <> 'bad_date') AS first_fatal_line_id,
       n_fatal = 0 AS passed
FROM classified GROUP BY feed, file_name"""

FEED_SCORECARD = f"""WITH {READINGS},
once AS (
    SELECT feed, line_id, reason, count(*) AS copies,
           CASE WHEN reason IS NULL THEN (arrived_at::DATE - observed_on)::INT END AS delay
    FROM classified GROUP BY ALL
), feeds AS (
    SELECT feed, count(*) AS n_lines, sum(copies - 1)::BIGINT AS n_redelivered, count(reason) AS n_invalid,
           count(delay) AS n, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM once GROUP BY feed
)
SELECT * EXCLUDE (n, delays),
       delays[(n + 1) // 2] AS p50_delay_days, delays[(99 * n + 99) // 100] AS p99_delay_days
FROM feeds"""

CITY_CODE_AUDIT = f"""WITH {READINGS},
used AS (
    SELECT city_code, count(*) AS n FROM parsed
    WHERE observed_on IS NOT NULL AND temperature IS NOT NULL GROUP BY city_code
)
SELECT city_code, location, coalesce(n_definitions, 0) AS n_definitions, coalesce(n, 0) AS n_readings,
       CASE WHEN location IS NULL THEN 'unknown' WHEN n IS NULL THEN 'unused' ELSE 'used' END AS status
FROM cities FULL JOIN used USING (city_code)"""

DAILY_PEAK_OUTCOMES = f"""WITH {DAILY_PEAKS},
earlier AS (
    SELECT * FROM readings WHERE {_IN_FIRST_LOAD}
    QUALIFY row_number() OVER (PARTITION BY observed_on ORDER BY temperature DESC, location) = 1
)
SELECT observed_on, p.location, p.temperature,
       CASE WHEN e.temperature IS NULL THEN 'inserted'
            WHEN e.temperature <> p.temperature OR e.location <> p.location THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM daily_peaks p LEFT JOIN earlier e USING (observed_on)"""

CORRECTED_READINGS = f"""WITH {READINGS}
SELECT city_code, observed_at, temperature, line_id FROM readings
QUALIFY row_number() OVER (
    PARTITION BY city_code, observed_at ORDER BY arrived_at DESC NULLS LAST, line_id DESC
) = 1"""

YEAR_FOLDER_TOTALS = f"""WITH {READINGS}
SELECT year, count(*) FILTER ({_IN_FIRST_LOAD}) AS earlier_rows,
       count(*) FILTER (NOT {_IN_FIRST_LOAD}) AS added_rows,
       count(*) AS total_rows, max(temperature) AS max_temperature
FROM (SELECT DISTINCT * FROM readings) GROUP BY year"""

TEMPERATURE_ROLLUP = f"""WITH {READINGS}
SELECT CASE grouping(city_code, year, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 7 THEN 'city' ELSE 'all'
       END AS grain,
       city_code, year, month, day, count(*) AS n_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM readings GROUP BY ROLLUP (city_code, year, month, day) HAVING n_readings > 0"""

TEMPERATURE_QUANTILES = f"""WITH {READINGS},
seasons AS (
    SELECT city_code, month, count(*) AS n, list(temperature ORDER BY temperature) AS ascending
    FROM readings GROUP BY ALL
)
SELECT city_code, month, n AS n_readings, ascending[(n + 19) // 20] AS p05,
       ascending[(n + 1) // 2] AS p50, ascending[(19 * n + 19) // 20] AS p95
FROM seasons"""

TEMPERATURE_OUTLIERS = f"""WITH {READINGS},
once AS (SELECT DISTINCT * FROM readings),
seasons AS (
    SELECT city_code, month, count(*) AS n, list(temperature ORDER BY temperature) AS ascending
    FROM once GROUP BY ALL HAVING n >= 20
), quartiles AS (
    SELECT city_code, month, ascending[(n + 3) // 4] AS q1, ascending[(3 * n + 3) // 4] AS q3 FROM seasons
)
SELECT line_id, city_code, observed_on, temperature, q1, q3
FROM once JOIN quartiles USING (city_code, month)
WHERE temperature < q1 - 3 * (q3::BIGINT - q1) OR temperature > q3 + 3 * (q3::BIGINT - q1)"""

MONTHLY_ANOMALIES = f"""WITH {CITY_PEAKS},
normals AS (SELECT city_code, month, avg(peak) AS normal_peak FROM peaks GROUP BY ALL)
SELECT city_code, year, month, count(*) AS n_days, avg(peak) AS mean_peak, normal_peak,
       avg(peak) - normal_peak AS anomaly
FROM peaks JOIN normals USING (city_code, month) GROUP BY city_code, year, month, normal_peak"""

WARMING_TRENDS = f"""WITH {CITY_PEAKS},
months AS (SELECT city_code, year, month, avg(peak) AS mean FROM peaks GROUP BY ALL)
SELECT city_code, count(*) AS n_slopes, median((y.mean - x.mean) / (y.year - x.year)) AS degrees_per_year
FROM months x JOIN months y USING (city_code, month) WHERE x.year < y.year GROUP BY city_code"""

RECORD_DAYS = f"""WITH {CITY_PEAKS}
SELECT city_code, p.observed_on, p.peak AS temperature, max(e.peak) AS previous_record,
       first(e.observed_on ORDER BY e.peak DESC, e.observed_on) AS previous_record_on
FROM peaks p JOIN peaks e USING (city_code, month) WHERE e.observed_on < p.observed_on
GROUP BY city_code, p.observed_on, p.peak HAVING p.peak > previous_record"""

HEAT_WAVES = f"""WITH {CITY_PEAKS},
hot AS (
    SELECT *, observed_on - row_number() OVER (PARTITION BY city_code ORDER BY observed_on)::INT AS run
    FROM peaks WHERE peak >= 35
)
SELECT city_code, min(observed_on) AS first_day, max(observed_on) AS last_day, count(*)::INT AS n_days,
       max(peak) AS max_temperature, first(observed_on ORDER BY peak DESC, observed_on) AS hottest_day
FROM hot GROUP BY city_code, run HAVING n_days >= 3"""

REPORTING_GAPS = f"""WITH {CITY_PEAKS},
steps AS (
    SELECT *, lag(observed_on) OVER (PARTITION BY city_code ORDER BY observed_on) AS previous FROM peaks
)
SELECT city_code, previous + 1 AS first_missing, observed_on - 1 AS last_missing,
       (observed_on - previous - 1)::INT AS n_days
FROM steps WHERE n_days > 0"""

FILLED_DAILY_PEAKS = f"""WITH {CITY_PEAKS},
spans AS (
    SELECT *, lead(observed_on) OVER days - observed_on AS span, lead(peak) OVER days AS next_peak
    FROM peaks WINDOW days AS (PARTITION BY city_code ORDER BY observed_on)
)
SELECT city_code, observed_on, peak::DOUBLE AS peak, false AS is_filled FROM peaks
UNION ALL
SELECT city_code, observed_on + nth::INT, (peak * (span - nth) + next_peak * nth) / span, true
FROM (SELECT *, unnest(range(1, span)) AS nth FROM spans WHERE span <= 4)"""

ROLLING_PEAKS = f"""WITH {CITY_PEAKS}
SELECT city_code, p.observed_on, p.peak,
       p.peak::BIGINT - max(e.peak) FILTER (e.observed_on = p.observed_on - 1) AS change_1d,
       (count(*) FILTER (e.observed_on >= p.observed_on - 6))::INT AS days_7d,
       avg(e.peak) FILTER (e.observed_on >= p.observed_on - 6) AS mean_7d,
       max(e.peak) AS max_30d
FROM peaks p JOIN peaks e USING (city_code)
WHERE e.observed_on BETWEEN p.observed_on - 29 AND p.observed_on
GROUP BY city_code, p.observed_on, p.peak"""

CITY_CORRELATIONS = f"""WITH {CITY_PEAKS},
anomalies AS (
    SELECT city_code, observed_on,
           (peak * count(*) OVER season - sum(peak) OVER season) / count(*) OVER season AS anomaly
    FROM peaks WINDOW season AS (PARTITION BY city_code, month)
)
SELECT a.city_code AS city_a, b.city_code AS city_b, count(*) AS n_days,
       CASE WHEN min(a.anomaly) < max(a.anomaly) AND min(b.anomaly) < max(b.anomaly)
            THEN corr(a.anomaly, b.anomaly) END AS correlation
FROM anomalies a JOIN anomalies b ON a.observed_on = b.observed_on AND a.city_code > b.city_code
GROUP BY ALL HAVING n_days >= 10"""

CITY_SEASONAL_MODEL = f"""WITH {CITY_PEAKS},
days AS (
    SELECT *, 2 * pi() * dayofyear(observed_on) / 365.25 AS angle, cos(angle) AS c, sin(angle) AS s FROM peaks
), curves AS (
    SELECT city_code, count(*) AS n_days, 1 - corr(c, s) ^ 2 AS unshared,
           (regr_slope(peak, c) - regr_slope(s, c) * regr_slope(peak, s)) / unshared AS cos_weight,
           (regr_slope(peak, s) - regr_slope(c, s) * regr_slope(peak, c)) / unshared AS sin_weight,
           avg(peak) - cos_weight * avg(c) - sin_weight * avg(s) AS base_level
    FROM days GROUP BY city_code HAVING count(DISTINCT month) >= 6
)
SELECT city_code, n_days, base_level, cos_weight, sin_weight,
       sqrt(avg((peak - base_level - cos_weight * c - sin_weight * s) ^ 2)) AS rmse
FROM days JOIN curves USING (city_code) GROUP BY ALL"""

# The climate cluster columns that do not depend on the clustering.
CITY_PROFILES = f"""WITH {CITY_PEAKS}
SELECT city_code,
       avg(peak) FILTER (month <= 3) AS q1_peak, avg(peak) FILTER (month BETWEEN 4 AND 6) AS q2_peak,
       avg(peak) FILTER (month BETWEEN 7 AND 9) AS q3_peak, avg(peak) FILTER (month >= 10) AS q4_peak
FROM peaks GROUP BY city_code HAVING count(DISTINCT quarter(observed_on)) = 4"""

# The forecast columns that do not depend on the model.
FORECAST_DAYS = f"""WITH {CITY_PEAKS}
SELECT p.city_code, p.observed_on, p.peak, e.peak AS previous_peak
FROM peaks p JOIN peaks e ON p.city_code = e.city_code AND p.observed_on = e.observed_on + 1
WHERE p.observed_on >= '2024-01-01'"""
