-- The opportunity stage lookup with how many raw rows carry each value; raw values
-- missing from the lookup appear with NULL labels.
WITH c AS (SELECT stagename AS raw_value, count(*) AS n FROM crm_opportunity GROUP BY stagename)
SELECT coalesce(m.stage_name, c.raw_value) AS stage_name, m.stage_label, m.is_closed, m.is_won, m.pipeline_phase, m.sort_order,
       coalesce(c.n, 0) AS deals
FROM opportunity_stage_lookup_map m FULL OUTER JOIN c ON m.stage_name = c.raw_value
