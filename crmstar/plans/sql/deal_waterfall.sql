-- Open deal amount at each month's ends from deal states, and the moves between them.
WITH log AS (
    SELECT DISTINCT id, opportunityid, createddate, stagename, coalesce(amount, 0) AS amount
    FROM opportunity_history WHERE createddate < TIMESTAMP '2024-02-01'
), c AS (
    SELECT *, stagename NOT IN ('Closed Won', 'Closed Lost') AS is_open,
           lag(id) OVER w IS NULL AS is_first, lag(amount) OVER w AS old,
           lag(stagename) OVER w NOT IN ('Closed Won', 'Closed Lost') AS was_open,
           lead(createddate) OVER w AS until
    FROM log WINDOW w AS (PARTITION BY opportunityid ORDER BY createddate, id)
), months AS (
    SELECT unnest(generate_series((SELECT date_trunc('month', min(createddate)) FROM log),
                                  TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS m
)
SELECT CAST(m AS DATE) AS month_start,
       coalesce((SELECT sum(amount) FROM c WHERE is_open AND createddate < m AND (until IS NULL OR until >= m)), 0) AS opening_amount,
       coalesce(sum(amount) FILTER (is_first AND is_open), 0) AS created_amount,
       coalesce(sum(amount) FILTER (NOT is_first AND NOT was_open AND is_open), 0) AS reopened_amount,
       coalesce(sum(amount - old) FILTER (was_open AND is_open), 0) AS changed_amount,
       coalesce(sum(old) FILTER (was_open AND stagename = 'Closed Won'), 0) AS won_amount,
       coalesce(sum(old) FILTER (was_open AND stagename = 'Closed Lost'), 0) AS lost_amount,
       coalesce((SELECT sum(amount) FROM c WHERE is_open AND createddate < m + INTERVAL 1 MONTH
                 AND (until IS NULL OR until >= m + INTERVAL 1 MONTH)), 0) AS closing_amount
FROM months LEFT JOIN c ON date_trunc('month', createddate) = m GROUP BY m
