"""DuckDB SQL reference implementations of the individual job steps."""

from tallyloom.plans.inputs_sql import (
    CITIES,
    DAILY_PEAKS,
    LISTS,
    READINGS,
    RECOMMENDATIONS,
    WORDS,
)

FILE_LINES = "SELECT coalesce(line, '') AS line FROM text_lines"

LINE_WORDS = f"WITH {WORDS} SELECT line_id, word FROM words"

WORD_TOTALS = f"WITH {WORDS} SELECT word, count(*) AS total FROM words GROUP BY word"

SORTED_COUNTS = f"WITH {WORDS} SELECT word AS key, count(*) AS value FROM words GROUP BY word ORDER BY word"

PUBLISHED_COUNTS = (
    f"WITH {WORDS} SELECT word || chr(9) || count(*) AS line FROM words GROUP BY word"
)

CITY_DICTIONARY = f"WITH {CITIES} SELECT city_code, location FROM cities"

READING_FIELDS = f"WITH {READINGS} SELECT line_id, observed_at, city_code, temperature_text FROM fields"

READING_DATES = f"WITH {READINGS} SELECT line_id, observed_at, observed_on FROM parsed"

READING_DATE_PARTS = f"""WITH {READINGS}
SELECT line_id, observed_on,
       year(observed_on)::INT AS year, month(observed_on)::INT AS month, day(observed_on)::INT AS day
FROM parsed"""

READING_TEMPERATURES = (
    f"WITH {READINGS} SELECT line_id, temperature_text, temperature FROM parsed"
)

WELL_FORMED_READINGS = f"""WITH {READINGS}
SELECT line_id, observed_on, city_code, temperature
FROM classified WHERE reason IS NULL OR reason = 'unknown_city'"""

LOCATED_READINGS = f"""WITH {READINGS}
SELECT city_code, line_id, observed_on, temperature, location
FROM classified WHERE reason IS NULL OR reason = 'unknown_city'"""

DAILY_PEAK = (
    f"WITH {DAILY_PEAKS} SELECT observed_on, location, temperature FROM daily_peaks"
)

RANKED_FIRST_DAYS = f"""WITH {DAILY_PEAKS}
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY day)::INT AS place,
       day, location, temperature
FROM daily_peaks QUALIFY place <= 2"""

ADJACENCY = f"WITH {LISTS} SELECT line_id, person, friends FROM lists"

LISTED_PAIRS = f"WITH {LISTS} SELECT person_a, person_b, line_id FROM direct"

DIRECT_PAIRS = f"WITH {LISTS} SELECT person_a, person_b FROM direct"

CANDIDATE_PAIRS = (
    f"WITH {RECOMMENDATIONS} SELECT person_a, person_b, via FROM candidates"
)

TAGGED_PAIRS = f"""WITH {RECOMMENDATIONS}
SELECT person_a, person_b, 0 AS indirect, NULL AS via FROM direct
UNION ALL SELECT person_a, person_b, 1, via FROM candidates"""

FORMATTED_KEYS = f"""WITH {DAILY_PEAKS}, {RECOMMENDATIONS}
SELECT year || '-' || month || '-' || day || '@' || location AS key, temperature::BIGINT AS value,
       'day' AS layout
FROM daily_peaks QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY temperature DESC, day) <= 2
UNION ALL SELECT person_a || '-' || person_b, mutual_friends, 'pair' FROM recommendations"""
