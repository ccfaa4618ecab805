-- For each case, the state of each deal of its account just before the case was raised.
WITH log AS (
    SELECT DISTINCT h.id, h.opportunityid, h.createddate, h.stagename, h.amount, o.accountid
    FROM opportunity_history h JOIN crm_opportunity o ON o.id = h.opportunityid WHERE o.accountid IS NOT NULL
), states AS (
    SELECT c.id AS case_id, l.stagename, l.amount,
           row_number() OVER (PARTITION BY c.id, l.opportunityid ORDER BY l.createddate DESC, l.id DESC) AS newest
    FROM crm_case c JOIN log l ON l.accountid = c.accountid AND l.createddate < c.createddate
), sums AS (
    SELECT case_id, count(*) AS deals, sum(coalesce(amount, 0)) AS amount FROM states
    WHERE newest = 1 AND stagename NOT IN ('Closed Won', 'Closed Lost') GROUP BY 1
)
SELECT c.id AS case_id, c.accountid AS account_id, c.createddate AS created_at,
       coalesce(s.deals, 0) AS open_deals, CAST(coalesce(s.amount, 0) AS DECIMAL(28, 2)) AS open_amount
FROM crm_case c LEFT JOIN sums s ON s.case_id = c.id
