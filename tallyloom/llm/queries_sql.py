"""DuckDB reference implementations of the queries expressible in SQL, used by tests to validate results."""


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_TEXT = "coalesce(text, '')"
_URL = "coalesce(url, '')"
_INDEX_WORDS = (
    rf"regexp_extract_all({_ascii_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_INDEX_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_INDEX_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS n, array_to_string(words[i:i + 9], ' ') AS phrase
    FROM items, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(i)
    WHERE len(words) > 0
),
places AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([array_to_string(words[j:j + n - 1], ' ') FOR j IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word FROM places JOIN windows USING (n, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
urls AS (
    SELECT page_id, {_ascii_lower(f"regexp_extract({_URL}, '://([^/?#]*)', 1)")} AS host,
        regexp_extract({_URL}, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(r.host) DESC, len(r.path) DESC) = 1
"""
