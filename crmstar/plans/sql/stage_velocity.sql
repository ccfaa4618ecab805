-- Stay of deals in each stage: time from entering a stage to the deal's next change.
WITH log AS (
  SELECT DISTINCT id, opportunityid, stagename, createddate FROM opportunity_history
  WHERE stagename IS DISTINCT FROM fromopportunitystagename
), steps AS (
  SELECT createddate,
         lag(stagename) OVER w AS stage,
         lag(createddate) OVER w AS prev_at
  FROM log
  WINDOW w AS (PARTITION BY opportunityid ORDER BY createddate ASC NULLS LAST, id)
), stays AS (
  SELECT stage, epoch_us(createddate) - epoch_us(prev_at) AS us
  FROM steps WHERE prev_at IS NOT NULL AND createddate IS NOT NULL
)
SELECT stage, count(*) AS exits,
       CAST(sum(us) AS DOUBLE) / count(*) / 3600000000.0 AS avg_hours_in_stage,
       min(us) / 3600000000.0 AS min_hours_in_stage,
       max(us) / 3600000000.0 AS max_hours_in_stage
FROM stays GROUP BY stage
