-- Kaplan-Meier estimate of leads without conversion and deals without closing, per source.
WITH records AS (
    SELECT 'lead' AS record_kind, leadsource AS lead_source, CAST(createddate AS DATE) AS made, isconverted IS TRUE AS done, CAST(converteddate AS DATE) AS done_on FROM crm_lead
    UNION ALL
    SELECT 'deal', leadsource, CAST(createddate AS DATE), isclosed IS TRUE, CAST(closedate AS DATE) FROM crm_opportunity
), timed AS (
    SELECT record_kind, lead_source, done AND done_on <= DATE '2024-02-01' AS happened,
           greatest(0, (CASE WHEN done AND done_on <= DATE '2024-02-01' THEN done_on ELSE DATE '2024-02-01' END) - made) AS duration_days
    FROM records WHERE NOT done OR done_on IS NOT NULL
), lines AS (
    SELECT record_kind, lead_source, duration_days, count(*) AS n, count(*) FILTER (happened) AS outcomes FROM timed GROUP BY ALL
), risk AS (
    SELECT *, sum(n) OVER (PARTITION BY record_kind, lead_source ORDER BY duration_days DESC) AS at_risk FROM lines
)
SELECT record_kind, lead_source, CAST(duration_days AS BIGINT) AS duration_days, CAST(at_risk AS BIGINT) AS at_risk, outcomes,
       product(1 - outcomes / at_risk) OVER (PARTITION BY record_kind, lead_source ORDER BY duration_days) AS open_share
FROM risk WHERE outcomes > 0
