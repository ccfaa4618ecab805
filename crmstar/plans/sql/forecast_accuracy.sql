-- Deal states at both ends of every quarter, summed per owner.
WITH log AS (SELECT DISTINCT id, opportunityid, createddate, stagename, amount, closedate, forecastcategory FROM opportunity_history),
quarters AS (
    SELECT unnest(generate_series((SELECT date_trunc('quarter', least(min(createddate), min(closedate))) FROM log),
                                  TIMESTAMP '2023-10-01', INTERVAL 3 MONTH)) AS q
), moments AS (
    SELECT q, q AS moment, true AS opening FROM quarters UNION ALL SELECT q, q + INTERVAL 3 MONTH, false FROM quarters
), states AS (
    SELECT q, opening, log.*,
           row_number() OVER (PARTITION BY q, opening, opportunityid ORDER BY createddate DESC, log.id DESC) AS newest
    FROM moments JOIN log ON createddate < moment
)
SELECT o.ownerid AS owner_id, CAST(q AS DATE) AS quarter_start,
       coalesce(sum(s.amount) FILTER (opening AND s.forecastcategory = 'Pipeline'), 0) AS pipeline_amount,
       coalesce(sum(s.amount) FILTER (opening AND s.forecastcategory = 'Best Case'), 0) AS best_case_amount,
       coalesce(sum(s.amount) FILTER (opening AND s.forecastcategory = 'Commit'), 0) AS commit_amount,
       coalesce(sum(s.amount) FILTER (opening AND s.forecastcategory = 'Closed'), 0) AS closed_amount,
       coalesce(sum(s.amount) FILTER (opening AND coalesce(s.forecastcategory, '') NOT IN ('Pipeline', 'Best Case', 'Commit', 'Closed')), 0) AS other_amount,
       coalesce(sum(s.amount) FILTER (NOT opening AND s.stagename = 'Closed Won'), 0) AS won_amount
FROM states s LEFT JOIN crm_opportunity o ON o.id = s.opportunityid
WHERE newest = 1 AND date_trunc('quarter', s.closedate) = q GROUP BY ALL
