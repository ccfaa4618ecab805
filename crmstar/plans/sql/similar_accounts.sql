-- Groups of accounts with equal or similar names, from all pairs of names.
WITH RECURSIVE named AS (
    SELECT id, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS plain FROM crm_account
), parts AS (
    SELECT id, plain, list_distinct([substring(' ' || plain || ' ', i, 3) FOR i IN range(1, length(plain) + 1)]) AS parts FROM named WHERE plain <> ''
), links AS (
    SELECT a.id AS a, b.id AS b, len(list_intersect(a.parts, b.parts)) AS both_have, len(a.parts) + len(b.parts) - both_have AS all_parts
    FROM parts a JOIN parts b ON a.id <> b.id
    WHERE 10 * len(list_intersect(a.parts, b.parts)) >= 8 * (len(a.parts) + len(b.parts) - len(list_intersect(a.parts, b.parts)))
), reach AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), grouped AS (
    SELECT a AS account_id, min(b) AS group_id FROM reach GROUP BY 1
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT max(both_have / all_parts) FROM links WHERE a = account_id) AS best_similarity
FROM grouped
