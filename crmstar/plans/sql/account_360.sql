-- One row per account: contacts, deals, open pipeline, won revenue and case load.
WITH c AS (SELECT account_id, count(*) AS n FROM dim_contact GROUP BY account_id),
o AS (
  SELECT account_id, count(*) AS n,
         CAST(sum(CASE WHEN is_closed = false THEN amount END) AS DECIMAL(28,2)) AS open_amt,
         CAST(sum(CASE WHEN is_won THEN amount END) AS DECIMAL(28,2)) AS won_amt
  FROM fct_opportunity GROUP BY account_id
),
k AS (
  SELECT account_id, count(*) AS n,
         CAST(sum(CASE WHEN is_closed = false THEN 1 ELSE 0 END) AS BIGINT) AS open_n,
         max(created_at) AS last_created
  FROM fct_case GROUP BY account_id
)
SELECT a.account_id, a.account_name, a.account_tier,
       coalesce(c.n, 0) AS contact_count, coalesce(o.n, 0) AS opportunity_count,
       o.open_amt AS open_pipeline_amount, o.won_amt AS won_amount,
       coalesce(k.n, 0) AS case_count, coalesce(k.open_n, 0) AS open_case_count,
       k.last_created AS last_case_created_at
FROM dim_account a
LEFT JOIN c ON a.account_id = c.account_id
LEFT JOIN o ON a.account_id = o.account_id
LEFT JOIN k ON a.account_id = k.account_id
