-- Per account and billing country: open pipeline, won revenue, win rate, size bands.
WITH g AS (
  SELECT f.account_id, d.billing_country,
         CAST(sum(CASE WHEN f.is_closed = false THEN f.amount END) AS DECIMAL(28,2)) AS open_pipeline_amount,
         CAST(sum(CASE WHEN f.is_won THEN f.amount END) AS DECIMAL(28,2)) AS won_amount,
         CAST(sum(CASE WHEN f.is_closed THEN 1 ELSE 0 END) AS BIGINT) AS closed_count,
         CAST(sum(CASE WHEN f.is_won AND f.is_closed THEN 1 ELSE 0 END) AS BIGINT) AS won_count,
         CAST(sum(CASE WHEN f.deal_size_category = 'Small' THEN 1 ELSE 0 END) AS BIGINT) AS small_deals,
         CAST(sum(CASE WHEN f.deal_size_category = 'Medium' THEN 1 ELSE 0 END) AS BIGINT) AS medium_deals,
         CAST(sum(CASE WHEN f.deal_size_category = 'Large' THEN 1 ELSE 0 END) AS BIGINT) AS large_deals,
         CAST(sum(CASE WHEN f.deal_size_category = 'Unknown' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_deals
  FROM fct_opportunity f
  LEFT JOIN dim_account d ON f.account_id = d.account_id
  GROUP BY f.account_id, d.billing_country
)
SELECT account_id, billing_country, open_pipeline_amount, won_amount, closed_count, won_count,
       CASE WHEN closed_count <> 0 THEN CAST((won_count * 20000 + closed_count)
            // (2 * closed_count) AS DOUBLE) / 100.0 END AS win_rate_pct,
       small_deals, medium_deals, large_deals, unknown_deals
FROM g
