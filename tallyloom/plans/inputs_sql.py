"""DuckDB CTEs that parse the input tables, shared by the other ``*_sql`` modules."""

WORDS = r"""
line_words AS (
    SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM text_lines
), words AS (
    SELECT line_id, folder, file_name, arrived_at,
           unnest(words) AS word, generate_subscripts(words, 1) AS nth
    FROM line_words
)"""

CITIES = """
definitions AS (
    SELECT line_no, parts[1] AS city_code, parts[2] AS location
    FROM (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS parts FROM city_lines)
    WHERE len(parts) >= 2
), cities AS (
    SELECT city_code, arg_max(location, line_no) AS location, count(*) AS n_definitions
    FROM definitions GROUP BY city_code
)"""

READINGS = rf"""{CITIES},
fields AS (
    SELECT * EXCLUDE (parts), parts[1] AS observed_at, parts[2] AS city_code, parts[3] AS temperature_text
    FROM (SELECT *, regexp_extract_all(line, '[^\t]+') AS parts FROM reading_lines)
), date_fields AS (
    SELECT * EXCLUDE (parts),
           try_cast(parts.y AS INT) AS y, try_cast(parts.m AS INT) AS m, try_cast(parts.d AS INT) AS d
    FROM (
        SELECT *, regexp_extract(observed_at, '^ *([0-9]+)- *([0-9]+)- *([0-9]+)', ['y', 'm', 'd']) AS parts
        FROM fields
    )
), rolled AS (
    SELECT * EXCLUDE (y, m, d),
           CASE WHEN y <= 9999 AND m <= 9999 AND d <= 9999
                THEN CAST(make_date(y, 1, 1) + to_months(m - 1) AS DATE) + (d - 1) END AS rolled_date
    FROM date_fields
), parsed AS (
    SELECT * EXCLUDE (rolled_date),
           CASE WHEN year(rolled_date) BETWEEN 1 AND 9999 THEN rolled_date END AS observed_on,
           CASE WHEN regexp_full_match(temperature_text, '[+-]?[0-9]+')
                THEN try_cast(temperature_text AS INT) END AS temperature
    FROM rolled
), classified AS (
    SELECT parsed.*, location,
           CASE WHEN observed_at IS NULL THEN 'empty'
                WHEN observed_on IS NULL THEN 'bad_date'
                WHEN temperature_text IS NULL THEN 'missing_field'
                WHEN temperature IS NULL THEN 'bad_temperature'
                WHEN location IS NULL THEN 'unknown_city' END AS reason
    FROM parsed LEFT JOIN cities USING (city_code)
), readings AS (
    SELECT *, year(observed_on)::INT AS year, month(observed_on)::INT AS month, day(observed_on)::INT AS day
    FROM classified WHERE reason IS NULL
)"""

DAILY_PEAKS = f"""{READINGS},
daily_peaks AS (
    SELECT observed_on, year, month, day, location, temperature FROM readings
    QUALIFY row_number() OVER (PARTITION BY observed_on ORDER BY temperature DESC, location) = 1
)"""

CITY_PEAKS = f"""{READINGS},
peaks AS (
    SELECT city_code, location, observed_on, year, month, day, max(temperature) AS peak
    FROM readings GROUP BY ALL
)"""

LISTS = """
lists AS (
    SELECT line_id, names[1] AS person, names[2:] AS friends
    FROM (SELECT line_id, regexp_extract_all(line, '[^ ]+') AS names FROM friend_lines)
    WHERE len(names) > 0
), listings AS (
    SELECT line_id, person, unnest(friends) AS friend, generate_subscripts(friends, 1) AS nth FROM lists
), direct AS (
    SELECT greatest(person, friend) AS person_a, least(person, friend) AS person_b, line_id FROM listings
), circles AS (
    SELECT DISTINCT person, friend FROM listings WHERE person <> friend
), people AS (
    SELECT person FROM lists UNION SELECT friend FROM listings
), links AS (
    SELECT person, friend FROM circles UNION SELECT friend, person FROM circles
), degrees AS (
    SELECT person, count(friend) AS degree FROM people LEFT JOIN links USING (person) GROUP BY person
)"""

RECOMMENDATIONS = f"""{LISTS},
candidates AS (
    SELECT greatest(x.friend, y.friend) AS person_a, least(x.friend, y.friend) AS person_b,
           x.person AS via, x.line_id
    FROM listings x JOIN listings y ON x.line_id = y.line_id AND x.nth < y.nth
), recommendations AS (
    SELECT person_a, person_b, count(*) AS mutual_friends, min(via) AS via
    FROM candidates ANTI JOIN direct USING (person_a, person_b)
    GROUP BY person_a, person_b
)"""

UPDATES = """
updates AS (
    SELECT update_id, changed_at, names[1] AS person, names[2:] AS friends
    FROM (SELECT DISTINCT *, regexp_extract_all(line, '[^ ]+') AS names FROM friend_updates)
    WHERE len(names) > 0
), latest_updates AS (
    SELECT * FROM updates WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY changed_at DESC, update_id DESC) = 1
)"""
