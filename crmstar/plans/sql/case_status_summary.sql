-- Per case id in the status log: row count, first and last change time.
SELECT caseid, count(*) AS total_status_changes,
       min(lastmodifieddate) AS first_status_change_date,
       max(lastmodifieddate) AS last_status_change_date
FROM case_history
GROUP BY caseid
