-- Leads per source and industry with conversion rate and mean days to convert.
WITH g AS (
  SELECT lead_source, industry, count(*) AS total_leads,
         CAST(sum(CASE WHEN is_converted THEN 1 ELSE 0 END) AS BIGINT) AS converted_leads,
         CAST(sum(CASE WHEN is_hot_lead THEN 1 ELSE 0 END) AS BIGINT) AS hot_leads,
         CAST(sum(days_to_convert) AS DOUBLE) / count(days_to_convert) AS avg_days_to_convert
  FROM fct_lead
  GROUP BY lead_source, industry
)
SELECT lead_source, industry, total_leads, converted_leads, hot_leads,
       CAST((converted_leads * 20000 + total_leads) // (2 * total_leads) AS DOUBLE) / 100.0
         AS conversion_rate_pct,
       avg_days_to_convert
FROM g
ORDER BY total_leads DESC
