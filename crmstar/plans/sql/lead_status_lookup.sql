-- The lead status lookup with how many raw rows carry each value; raw values
-- missing from the lookup appear with NULL labels.
WITH c AS (SELECT status AS raw_value, count(*) AS n FROM crm_lead GROUP BY status)
SELECT coalesce(m.lead_status, c.raw_value) AS lead_status, m.status_label, m.is_active, m.is_converted, m.sort_order,
       coalesce(c.n, 0) AS leads
FROM lead_status_lookup_map m FULL OUTER JOIN c ON m.lead_status = c.raw_value
