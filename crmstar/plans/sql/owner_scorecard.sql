-- Per owner and quarter: deals won and lost, revenue, pipeline, leads and cases.
WITH d AS (
  SELECT owner_id, fiscal_year AS year, fiscal_quarter AS quarter,
         sum(CASE WHEN is_won THEN 1 ELSE 0 END) AS won_deals,
         sum(CASE WHEN is_closed AND NOT coalesce(is_won, false) THEN 1 ELSE 0 END) AS lost_deals,
         sum(CASE WHEN is_won THEN amount END) AS won_amount,
         sum(CASE WHEN is_closed = false THEN amount END) AS open_pipeline_amount,
         0 AS leads_created, 0 AS leads_converted, 0 AS cases_created, 0 AS cases_closed
  FROM fct_opportunity GROUP BY 1, 2, 3
), l AS (
  SELECT owner_id, CAST(year(created_at) AS BIGINT) AS year,
         CAST(quarter(created_at) AS BIGINT) AS quarter,
         0, 0, NULL, NULL, count(*), sum(CASE WHEN is_converted THEN 1 ELSE 0 END), 0, 0
  FROM fct_lead GROUP BY 1, 2, 3
), k AS (
  SELECT owner_id, CAST(year(created_at) AS BIGINT), CAST(quarter(created_at) AS BIGINT),
         0, 0, NULL, NULL, 0, 0, count(*), sum(CASE WHEN is_closed THEN 1 ELSE 0 END)
  FROM fct_case GROUP BY 1, 2, 3
), s AS (
  SELECT * FROM d UNION ALL SELECT * FROM l UNION ALL SELECT * FROM k
), g AS (
  SELECT owner_id, year, quarter,
         CAST(sum(won_deals) AS BIGINT) AS won_deals, CAST(sum(lost_deals) AS BIGINT) AS lost_deals,
         CAST(sum(won_amount) AS DECIMAL(28,2)) AS won_amount,
         CAST(sum(open_pipeline_amount) AS DECIMAL(28,2)) AS open_pipeline_amount,
         CAST(sum(leads_created) AS BIGINT) AS leads_created,
         CAST(sum(leads_converted) AS BIGINT) AS leads_converted,
         CAST(sum(cases_created) AS BIGINT) AS cases_created,
         CAST(sum(cases_closed) AS BIGINT) AS cases_closed
  FROM s GROUP BY 1, 2, 3
)
SELECT g.owner_id, u.full_name AS owner_full_name, g.year, g.quarter, g.won_deals, g.lost_deals,
       g.won_amount, g.open_pipeline_amount, g.leads_created, g.leads_converted,
       g.cases_created, g.cases_closed
FROM g LEFT JOIN dim_user u ON g.owner_id = u.user_id
