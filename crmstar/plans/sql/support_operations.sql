-- Per creation week (Monday) and owner: load, resolution time, SLA compliance, escalations.
WITH g AS (
  SELECT CAST(created_at AS DATE) - CAST((dayofweek(CAST(created_at AS DATE)) + 6) % 7 AS INTEGER)
           AS week_start,
         owner_id, count(*) AS case_count,
         CAST(sum(CASE WHEN is_closed THEN 1 ELSE 0 END) AS BIGINT) AS closed_count,
         CAST(sum(hours_to_resolve) AS DOUBLE) / count(hours_to_resolve) AS avg_hours_to_resolve,
         sum(CASE WHEN resolved_within_sla THEN 1 ELSE 0 END) AS sla_met,
         count(resolved_within_sla) AS sla_known,
         sum(CASE WHEN is_escalated THEN 1 ELSE 0 END) AS escalated
  FROM fct_case
  GROUP BY 1, 2
)
SELECT g.week_start, g.owner_id, u.full_name AS owner_full_name, g.case_count, g.closed_count,
       g.avg_hours_to_resolve,
       CASE WHEN g.sla_known <> 0 THEN CAST((g.sla_met * 20000 + g.sla_known)
            // (2 * g.sla_known) AS DOUBLE) / 100.0 END AS sla_compliance_pct,
       CAST((g.escalated * 20000 + g.case_count) // (2 * g.case_count) AS DOUBLE) / 100.0
         AS escalation_rate_pct
FROM g
LEFT JOIN dim_user u ON g.owner_id = u.user_id
