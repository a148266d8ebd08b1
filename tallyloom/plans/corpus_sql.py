"""DuckDB reference SQL for the corpus queries."""

from tallyloom.plans.inputs_sql import WORDS

WORD_COUNT = f"WITH {WORDS} SELECT word, count(*) AS count FROM words GROUP BY word"

WORD_COUNT_MERGE = f"""WITH {WORDS}
SELECT word,
       count(*) FILTER (arrived_at IS NULL OR arrived_at < '2024-10-01') AS earlier_count,
       count(*) FILTER (arrived_at >= '2024-10-01') AS added_count,
       count(*) AS count
FROM words GROUP BY word"""

WORD_COUNT_BY_LANGUAGE = r"""
SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS n_documents
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY lang, word"""

WORD_COUNT_FOLDED = f"""WITH {WORDS},
spellings AS (
    SELECT word, count(*) AS n, lower(regexp_replace(word, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS term
    FROM words GROUP BY word
)
SELECT term, sum(n)::BIGINT AS count, count(*) AS n_spellings,
       first(word ORDER BY n DESC, word) AS top_spelling
FROM spellings WHERE term <> '' GROUP BY term"""

TOP_WORDS_PER_FOLDER = f"""WITH {WORDS},
counts AS (SELECT folder, word, count(*) AS count FROM words GROUP BY ALL)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY count DESC, word)::INT AS place,
       word, count, count / sum(count) OVER (PARTITION BY folder) AS share
FROM counts QUALIFY place <= 20"""

WORD_FREQUENCY_RANKS = f"""
SELECT word, count, row_number() OVER ranked AS place, (sum(count) OVER ranked)::BIGINT AS running_count,
       sum(count) OVER ranked / sum(count) OVER () AS coverage
FROM ({WORD_COUNT}) WINDOW ranked AS (ORDER BY count DESC, word)"""

TRENDING_WORDS = f"""WITH {WORDS},
counts AS (
    SELECT date_trunc('month', arrived_at)::DATE AS month_start, word, count(*) AS count
    FROM words WHERE arrived_at IS NOT NULL GROUP BY ALL
), previous AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, word, count AS n FROM counts
), grown AS (
    SELECT month_start, word, count, coalesce(n, 0) AS previous_count, count / (previous_count + 1) AS growth
    FROM counts LEFT JOIN previous USING (month_start, word)
    WHERE count >= 5 AND month_start IN (SELECT month_start FROM previous)
)
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY growth DESC, word)::INT AS place,
       word, count, previous_count, growth
FROM grown QUALIFY place <= 10"""

INVERTED_INDEX = f"""WITH {WORDS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id, nth) AS n FROM words
)
SELECT word, folder, file_name, count(*) AS count, list(n ORDER BY n) AS positions
FROM numbered GROUP BY ALL"""

_QUERY_TERMS = r"""asked AS (
    SELECT phrase_id, len(found) AS n_words, unnest(found) AS word, generate_subscripts(found, 1) AS nth
    FROM (SELECT phrase_id, regexp_extract_all(phrase, '[^ \t\n\r\f]+') AS found FROM search_phrases)
)"""

PHRASE_OCCURRENCES = f"""WITH {WORDS}, {_QUERY_TERMS},
numbered AS (
    SELECT word, folder, file_name, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id, nth) AS n
    FROM words
)
SELECT phrase_id, folder, file_name, n - nth + 1 AS position
FROM asked JOIN numbered USING (word) GROUP BY 1, 2, 3, 4 HAVING count(*) = min(n_words)"""

RANKED_FILES = f"""WITH {WORDS}, {_QUERY_TERMS},
lengths AS (
    SELECT folder, file_name, count(*) / avg(count(*)) OVER () AS length, count(*) OVER () AS n_files
    FROM words GROUP BY folder, file_name
), counts AS (
    SELECT word, folder, file_name, count(*) AS c, count(*) OVER (PARTITION BY word) AS d
    FROM words GROUP BY word, folder, file_name
), scored AS (
    SELECT phrase_id, folder, file_name,
           sum(ln(1 + (n_files - d + 0.5) / (d + 0.5)) * 2.2 * c / (c + 1.2 * (0.25 + 0.75 * length))) AS score
    FROM (SELECT DISTINCT phrase_id, word FROM asked) JOIN counts USING (word) JOIN lengths USING (folder, file_name)
    GROUP BY ALL
)
SELECT phrase_id,
       row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 9) DESC, folder, file_name)::INTEGER AS place,
       folder, file_name, score
FROM scored QUALIFY place <= 10"""

FILE_KEYWORDS = f"""WITH {WORDS},
counts AS (SELECT folder, file_name, word, count(*) AS count FROM words GROUP BY ALL),
spread AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders,
           (SELECT count(DISTINCT (folder, file_name)) FROM counts) AS n_files
    FROM counts
), scored AS (SELECT *, count * ln(n_files / holders) AS score FROM spread WHERE holders < n_files)
SELECT folder, file_name,
       row_number() OVER (PARTITION BY folder, file_name ORDER BY round(score, 9) DESC, word)::INT AS place,
       word, count, score
FROM scored QUALIFY place <= 5"""

WORD_COLLOCATIONS = f"""WITH {WORDS},
pairs AS (
    SELECT x.word AS first_word, y.word AS second_word, count(*) AS count
    FROM words x JOIN words y ON x.line_id = y.line_id AND x.nth + 1 = y.nth GROUP BY ALL
)
SELECT *, count * sum(count) OVER ()
          / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY count >= 5"""

FREQUENT_WORD_PAIRS = f"""WITH {WORDS},
holdings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM (SELECT DISTINCT line_id, word FROM words)
)
SELECT x.word AS word_a, y.word AS word_b, count(*) AS n_lines,
       count(*) / (x.holders + y.holders - count(*)) AS jaccard
FROM holdings x JOIN holdings y ON x.line_id = y.line_id AND x.word > y.word
GROUP BY x.word, y.word, x.holders, y.holders
HAVING n_lines >= 2 AND n_lines * 1000 >= (SELECT count(DISTINCT line_id) FROM words)"""

# File and split counts depend on the physical layout, so the reference query covers only these profile columns.
FOLDER_SIZES = """
SELECT folder, sum(strlen(line) + 1)::BIGINT AS total_bytes, count(*) AS n_lines
FROM text_lines WHERE line IS NOT NULL GROUP BY folder"""

# Exact counts that the vocabulary sketches approximate.
VOCABULARY_SIZE = f"""WITH {WORDS}
SELECT CASE grouping(folder, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'folder' ELSE 'all' END AS grain,
       folder, month_start, count(*) AS n_words, count(DISTINCT word) AS distinct_words
FROM (SELECT *, date_trunc('month', arrived_at)::DATE AS month_start FROM words)
GROUP BY ROLLUP (folder, month_start) HAVING n_words > 0"""
