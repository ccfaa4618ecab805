-- Deal changes that arrive after newer ones were loaded on an earlier night.
WITH days AS (
    SELECT CAST(systemmodstamp AS DATE) AS day, max(createddate) AS newest FROM opportunity_history GROUP BY 1
), marks AS (
    SELECT d.day, max(e.newest) AS mark FROM days d JOIN days e ON e.day < d.day GROUP BY 1
)
SELECT DISTINCT id AS opportunity_history_id, opportunityid AS opportunity_id, stagename, createddate AS created_at,
       systemmodstamp AS delivered_at, mark AS high_water_at
FROM opportunity_history JOIN marks ON day = CAST(systemmodstamp AS DATE) WHERE createddate <= mark
