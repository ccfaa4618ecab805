-- Weekly (Monday) deals, leads and cases created per owner, with the change from the
-- owner's previous calendar week.  The week after each active one is listed too.
WITH s AS (
  SELECT owner_id, CAST(created_at AS DATE) - CAST((dayofweek(CAST(created_at AS DATE)) + 6) % 7 AS INTEGER) AS week_start,
         1 AS deals_created, 0 AS leads_created, 0 AS cases_created FROM fct_opportunity
  UNION ALL
  SELECT owner_id, CAST(created_at AS DATE) - CAST((dayofweek(CAST(created_at AS DATE)) + 6) % 7 AS INTEGER),
         0, 1, 0 FROM fct_lead
  UNION ALL
  SELECT owner_id, CAST(created_at AS DATE) - CAST((dayofweek(CAST(created_at AS DATE)) + 6) % 7 AS INTEGER),
         0, 0, 1 FROM fct_case
), t AS (
  SELECT * FROM s
  UNION ALL
  SELECT owner_id, week_start + 7, 0, 0, 0 FROM s WHERE week_start + 7 <= DATE '2024-02-01'
), w AS (
  SELECT owner_id, week_start, CAST(sum(deals_created) AS BIGINT) AS deals_created,
         CAST(sum(leads_created) AS BIGINT) AS leads_created,
         CAST(sum(cases_created) AS BIGINT) AS cases_created,
         CAST(sum(deals_created + leads_created + cases_created) AS BIGINT) AS total_activity
  FROM t GROUP BY owner_id, week_start
)
SELECT w.owner_id, u.full_name AS owner_full_name, w.week_start, w.deals_created,
       w.leads_created, w.cases_created, w.total_activity,
       coalesce(p.total_activity, 0) AS prev_week_activity,
       w.total_activity - coalesce(p.total_activity, 0) AS activity_change
FROM w
LEFT JOIN w p ON w.owner_id IS NOT DISTINCT FROM p.owner_id AND w.week_start = p.week_start + 7
LEFT JOIN dim_user u ON w.owner_id = u.user_id
