-- Deal stage-to-stage transition counts; a repeated change (same id) counts once.
-- Changes that keep the stage are no transitions.
SELECT fromopportunitystagename AS from_stage, stagename AS to_stage,
       count(DISTINCT id) AS transitions, count(DISTINCT opportunityid) AS deals,
       min(createddate) AS first_at, max(createddate) AS last_at
FROM opportunity_history
WHERE stagename IS DISTINCT FROM fromopportunitystagename
GROUP BY fromopportunitystagename, stagename
