-- Days compared with the same weekday up to twelve weeks before and after.
WITH records AS (
    SELECT 'deal' AS record_kind, CAST(createddate AS DATE) AS day FROM crm_opportunity
    UNION ALL SELECT 'lead', CAST(createddate AS DATE) FROM crm_lead
    UNION ALL SELECT 'case', CAST(createddate AS DATE) FROM crm_case
), spans AS (
    SELECT record_kind, min(day) AS first_day, max(day) AS last_day FROM records GROUP BY 1
), days AS (
    SELECT record_kind, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), counted AS (
    SELECT d.record_kind, d.day, count(r.day) AS created FROM days d LEFT JOIN records r USING (record_kind, day) GROUP BY ALL
), around AS (
    SELECT c.record_kind, c.day, c.created, n.created AS near, median(n.created) OVER (PARTITION BY c.record_kind, c.day) AS expected
    FROM counted c LEFT JOIN counted n ON n.record_kind = c.record_kind AND n.day <> c.day AND abs(n.day - c.day) <= 84 AND abs(n.day - c.day) % 7 = 0
)
SELECT record_kind, day, any_value(created) AS created, any_value(expected) AS expected, median(abs(near - expected)) AS spread,
       coalesce(abs(any_value(created) - any_value(expected)) > 5 * median(abs(near - expected)) AND abs(any_value(created) - any_value(expected)) > 5, false) AS is_unusual
FROM around GROUP BY record_kind, day
