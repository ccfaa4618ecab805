-- Accounts by the quarter of their first won deal, and what they bought in each quarter.
WITH bought AS (
    SELECT accountid, CAST(date_trunc('quarter', closedate) AS DATE) AS q, coalesce(amount, 0) AS amount
    FROM crm_opportunity WHERE iswon AND accountid IS NOT NULL
), cohorts AS (
    SELECT *, min(q) OVER (PARTITION BY accountid) AS cohort FROM bought
)
SELECT cohort AS cohort_quarter, q AS purchase_quarter, date_diff('quarter', cohort, q) AS quarters_since,
       (SELECT count(DISTINCT accountid) FROM cohorts c WHERE c.cohort = x.cohort) AS cohort_accounts,
       count(DISTINCT accountid) AS buying_accounts, CAST(sum(amount) AS DECIMAL(28, 2)) AS won_amount
FROM cohorts x GROUP BY cohort, q
