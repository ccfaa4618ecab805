-- Deals and won revenue per campaign counted from the deal fact, beside the stored counters.
WITH counted AS (
  SELECT campaign_id, count(*) AS n,
         CAST(sum(CASE WHEN is_won THEN 1 ELSE 0 END) AS BIGINT) AS won_n,
         CAST(sum(CASE WHEN is_won THEN amount END) AS DECIMAL(28,2)) AS won_amt,
         CAST(sum(CASE WHEN is_closed = false THEN amount END) AS DECIMAL(28,2)) AS open_amt
  FROM fct_opportunity WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT c.campaign_id, c.campaign_name,
       coalesce(k.n, 0) AS counted_deals, coalesce(k.won_n, 0) AS counted_won_deals,
       coalesce(k.won_amt, CAST(0 AS DECIMAL(28,2))) AS counted_won_amount,
       k.open_amt AS counted_open_pipeline,
       c.number_of_opportunities AS stored_opportunities,
       c.number_of_won_opportunities AS stored_won_opportunities,
       c.amount_won_opportunities AS stored_won_amount,
       CAST(c.amount_won_opportunities - coalesce(k.won_amt, 0) AS DECIMAL(28,2)) AS won_amount_gap
FROM dim_campaign c LEFT JOIN counted k ON c.campaign_id = k.campaign_id
