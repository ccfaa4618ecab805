-- Open cases at the end of each day per priority, from the first creation day to the run date.
WITH c AS (
  SELECT priority, CAST(created_at AS DATE) AS opened_day,
         CASE WHEN is_closed THEN CAST(closed_at AS DATE) END AS closed_day
  FROM fct_case WHERE created_at IS NOT NULL
), first AS (
  SELECT priority, least(min(opened_day), min(closed_day)) AS first_day FROM c GROUP BY priority
), days AS (
  SELECT f.priority, CAST(g.generate_series AS DATE) AS day
  FROM first f, generate_series(f.first_day, DATE '2024-02-01', INTERVAL 1 DAY) g
  WHERE f.first_day <= DATE '2024-02-01'
)
SELECT d.day, d.priority,
  (SELECT count(*) FROM c WHERE c.priority IS NOT DISTINCT FROM d.priority AND c.opened_day = d.day)
    AS opened_cases,
  (SELECT count(*) FROM c WHERE c.priority IS NOT DISTINCT FROM d.priority AND c.closed_day = d.day)
    AS closed_cases,
  (SELECT count(*) FROM c WHERE c.priority IS NOT DISTINCT FROM d.priority
     AND c.opened_day <= d.day AND (c.closed_day IS NULL OR c.closed_day > d.day)) AS open_cases
FROM days d
