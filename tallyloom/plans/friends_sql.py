"""DuckDB SQL reference implementations of the friend queries."""

from tallyloom.plans.inputs_sql import LISTS, RECOMMENDATIONS, UPDATES

FRIEND_RECOMMENDATIONS = f"""WITH {RECOMMENDATIONS}
SELECT person_a, person_b, mutual_friends FROM recommendations"""

HUB_LIMITED_RECOMMENDATIONS = f"""WITH {RECOMMENDATIONS}
SELECT person_a, person_b, count(*) AS mutual_friends
FROM candidates JOIN lists USING (line_id) ANTI JOIN direct USING (person_a, person_b)
WHERE len(friends) <= 50 GROUP BY ALL"""

TOP_RECOMMENDATIONS = f"""WITH {RECOMMENDATIONS},
suggestions AS (
    SELECT person_a AS person, person_b AS candidate, mutual_friends, via FROM recommendations
    UNION ALL SELECT person_b, person_a, mutual_friends, via FROM recommendations
)
SELECT person, row_number() OVER (PARTITION BY person ORDER BY mutual_friends DESC, candidate)::INT AS place,
       candidate, mutual_friends, via
FROM suggestions WHERE person <> candidate QUALIFY place <= 5"""

WEIGHTED_RECOMMENDATIONS = f"""WITH {LISTS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY person) AS size, count(*) OVER (PARTITION BY friend) AS holders
    FROM circles
), scored AS (
    SELECT x.friend AS person_a, y.friend AS person_b, count(*) AS shared_circles,
           sum(1 / ln(x.size)) AS weighted_score, count(*) / (x.holders + y.holders - count(*)) AS jaccard
    FROM members x JOIN members y ON x.person = y.person AND x.friend > y.friend
    GROUP BY x.friend, y.friend, x.holders, y.holders
)
SELECT * FROM scored ANTI JOIN direct USING (person_a, person_b)"""

FRIENDSHIP_EDGES = f"""WITH {LISTS}
SELECT greatest(person, friend) AS person_a, least(person, friend) AS person_b, count(*) AS n_listings,
       count(DISTINCT person) = 2 OR person_a = person_b AS confirmed
FROM listings GROUP BY person_a, person_b"""

ADJACENCY_AUDIT = f"""WITH {LISTS}
SELECT person,
       (SELECT count(*) FROM lists l WHERE l.person = p.person) AS n_lines,
       (SELECT count(*) FROM circles c WHERE c.person = p.person) AS n_friends,
       (SELECT count(*) - count(DISTINCT friend) FROM listings l WHERE l.person = p.person) AS n_repeats,
       person IN (SELECT person FROM listings WHERE person = friend) AS lists_self,
       (SELECT count(*) FROM circles c WHERE c.friend = p.person) AS n_listed_by,
       (SELECT count(*) FROM circles c ANTI JOIN circles r ON r.person = c.friend AND r.friend = c.person
        WHERE c.person = p.person) AS n_unreturned
FROM people p"""

REPAIRED_LISTS = f"""WITH {LISTS}
SELECT person, coalesce(list(friend ORDER BY friend) FILTER (friend IS NOT NULL), []) AS friends,
       count(friend) AS degree
FROM people LEFT JOIN links USING (person) GROUP BY person"""

PAIR_EXPANSION_PROFILE = f"""WITH {LISTS},
lengths AS (
    SELECT len(friends)::INT AS list_length, count(*) AS n_lines,
           n_lines * list_length * (list_length - 1) // 2 AS n_pairs
    FROM lists GROUP BY list_length
)
SELECT *, (sum(n_lines) OVER longer)::BIGINT AS lines_at_least,
       (sum(n_pairs) OVER longer)::BIGINT AS pairs_at_least
FROM lengths WINDOW longer AS (ORDER BY list_length DESC)"""

CURRENT_FRIEND_LISTS = f"""WITH {LISTS}, {UPDATES},
in_force AS (
    SELECT person, friends, changed_at FROM latest_updates
    UNION ALL
    SELECT person, flatten(list(friends)), NULL
    FROM lists ANTI JOIN latest_updates USING (person) GROUP BY person
)
SELECT person, list_sort(list_distinct([name FOR name IN friends IF name <> person])) AS friends, changed_at
FROM in_force"""

RECOMMENDATION_CHANGES = f"""WITH {RECOMMENDATIONS}, {UPDATES},
new_lists AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, * FROM (
        SELECT person, friends FROM latest_updates
        UNION ALL SELECT person, friends FROM lists ANTI JOIN latest_updates USING (person)
    )
), new_listings AS (
    SELECT line_id, person, unnest(friends) AS friend, generate_subscripts(friends, 1) AS nth FROM new_lists
), new_scores AS (
    SELECT greatest(x.friend, y.friend) AS person_a, least(x.friend, y.friend) AS person_b, count(*) AS score
    FROM new_listings x JOIN new_listings y ON x.line_id = y.line_id AND x.nth < y.nth GROUP BY ALL
), new_recommendations AS (
    SELECT * FROM new_scores
    ANTI JOIN new_listings ON person_a = greatest(person, friend) AND person_b = least(person, friend)
)
SELECT person_a, person_b, mutual_friends AS old_mutual_friends, score AS new_mutual_friends
FROM recommendations FULL JOIN new_recommendations USING (person_a, person_b)
WHERE mutual_friends IS DISTINCT FROM score"""

FRIENDSHIP_HISTORY = f"""WITH {LISTS}, {UPDATES},
versions AS (
    SELECT person, changed_at, arg_max(friends, update_id) AS friends,
           row_number() OVER (PARTITION BY person ORDER BY changed_at) AS nth
    FROM updates WHERE changed_at IS NOT NULL GROUP BY person, changed_at
), held AS (
    SELECT *, nth - row_number() OVER (PARTITION BY person, friend ORDER BY nth) AS run FROM (
        SELECT person, friend, 0 AS nth FROM circles UNION SELECT person, unnest(friends), nth FROM versions
    ) WHERE person <> friend
), runs AS (
    SELECT person, friend, min(nth) AS opened, max(nth) + 1 AS closed FROM held GROUP BY person, friend, run
)
SELECT r.person, friend, row_number() OVER (PARTITION BY r.person, friend ORDER BY opened)::INT AS spell,
       opening.changed_at AS valid_from, closing.changed_at AS valid_to
FROM runs r
LEFT JOIN versions opening ON opening.person = r.person AND opening.nth = opened
LEFT JOIN versions closing ON closing.person = r.person AND closing.nth = closed"""

FRIENDSHIP_CHURN = f"""
WITH spells AS MATERIALIZED (
    SELECT date_trunc('week', valid_from)::DATE AS added, date_trunc('week', valid_to)::DATE AS dropped
    FROM ({FRIENDSHIP_HISTORY})
), weeks AS (SELECT added AS week_start FROM spells UNION SELECT dropped FROM spells)
SELECT week_start,
       (SELECT count(*) FROM spells WHERE added = week_start) AS n_added,
       (SELECT count(*) FROM spells WHERE dropped = week_start) AS n_dropped,
       (SELECT count(*) FROM spells
        WHERE coalesce(added <= week_start, true) AND coalesce(dropped > week_start, true)) AS n_listed
FROM weeks WHERE week_start IS NOT NULL"""

RECOMMENDATION_BACKTEST = f"""WITH {RECOMMENDATIONS}, {UPDATES},
formed AS (
    SELECT DISTINCT greatest(person, friend) AS person_a, least(person, friend) AS person_b, true AS is_formed
    FROM (SELECT person, unnest(friends) AS friend FROM updates)
), scores AS (
    SELECT mutual_friends, count(*) AS n_pairs, count(is_formed) AS n_formed
    FROM recommendations LEFT JOIN formed USING (person_a, person_b) WHERE person_a <> person_b GROUP BY ALL
)
SELECT *, n_formed / n_pairs AS hit_rate,
       sum(n_formed) OVER higher / sum(n_pairs) OVER higher AS hit_rate_at_least
FROM scores WINDOW higher AS (ORDER BY mutual_friends DESC)"""

# Candidate pairs scored by link prediction, labeled by whether they later became friends.
OPEN_SUGGESTIONS = f"""WITH {RECOMMENDATIONS}, {UPDATES},
formed AS (
    SELECT greatest(person, friend) AS person_a, least(person, friend) AS person_b, min(changed_at) AS since
    FROM (SELECT person, unnest(friends) AS friend, changed_at FROM updates) GROUP BY ALL
)
SELECT person_a, person_b, count(DISTINCT via) AS shared_lists, since IS NOT NULL AS forms_later
FROM candidates ANTI JOIN direct USING (person_a, person_b) LEFT JOIN formed USING (person_a, person_b)
WHERE person_a <> person_b AND (since IS NULL OR since >= '2025-03-01') GROUP BY ALL"""

SIMILAR_FRIEND_LISTS = f"""WITH {LISTS},
members AS (SELECT *, count(*) OVER (PARTITION BY person) AS size FROM circles QUALIFY size >= 5)
SELECT x.person AS person_a, y.person AS person_b, count(*) AS shared_friends,
       count(*) / (x.size + y.size - count(*)) AS jaccard
FROM members x JOIN members y ON x.friend = y.friend AND x.person > y.person
GROUP BY x.person, y.person, x.size, y.size HAVING jaccard >= 0.5"""

_TRIANGLES = f"""{LISTS},
triangles AS (
    SELECT x.person, x.friend, y.friend AS third
    FROM links x JOIN links y ON x.person = y.person
    JOIN links z ON z.person = x.friend AND z.friend = y.friend
)"""

TIE_STRENGTH = f"""WITH {_TRIANGLES},
ties AS (
    SELECT person AS person_a, friend AS person_b, count(third) AS mutual_friends
    FROM links LEFT JOIN triangles USING (person, friend) WHERE person > friend GROUP BY ALL
)
SELECT ties.*, coalesce(mutual_friends / nullif(a.degree + b.degree - 2 - mutual_friends, 0), 0) AS overlap
FROM ties JOIN degrees a ON a.person = person_a JOIN degrees b ON b.person = person_b"""

CLUSTERING_COEFFICIENTS = f"""WITH {_TRIANGLES}
SELECT person, degree, count(third) // 2 AS triangles,
       CASE WHEN degree < 2 THEN 0 ELSE count(third) / (degree * (degree - 1)) END AS coefficient
FROM degrees LEFT JOIN triangles USING (person) GROUP BY person, degree"""

FRIEND_COMMUNITIES = f"""WITH RECURSIVE {LISTS},
voters AS (SELECT person, friend AS voter FROM links UNION ALL SELECT person, person FROM people),
labels AS (
    SELECT 0 AS step, person, person AS community FROM people
    UNION ALL
    SELECT step + 1, person, first(community ORDER BY votes DESC, community) FROM (
        SELECT step, voters.person, community, count(*) AS votes
        FROM voters JOIN labels ON labels.person = voter WHERE step < 10 GROUP BY ALL
    ) GROUP BY step, person
)
SELECT person, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels WHERE step = 10"""
