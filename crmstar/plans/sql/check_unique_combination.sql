-- Column tuples seen more than once; values as text joined by '|', NULL written as NULL.
SELECT 'stage_opportunity_history' AS model, 'opportunity_history_id,opportunityid' AS columns,
       coalesce(CAST(id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(opportunityid AS VARCHAR), 'NULL')
         AS tuple_text, count(*) AS occurrences
FROM opportunity_history GROUP BY id, opportunityid HAVING count(*) > 1
UNION ALL
SELECT 'dim_account', 'account_id,account_name',
       coalesce(CAST(account_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(account_name AS VARCHAR), 'NULL'),
       count(*)
FROM dim_account GROUP BY account_id, account_name HAVING count(*) > 1
UNION ALL
SELECT 'fct_opportunity', 'opportunity_id,fiscal_year,fiscal_quarter',
       coalesce(CAST(opportunity_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(fiscal_year AS VARCHAR), 'NULL')
         || '|' || coalesce(CAST(fiscal_quarter AS VARCHAR), 'NULL'),
       count(*)
FROM fct_opportunity GROUP BY opportunity_id, fiscal_year, fiscal_quarter HAVING count(*) > 1
UNION ALL
SELECT 'fct_case', 'case_id,case_number',
       coalesce(CAST(case_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(case_number AS VARCHAR), 'NULL'),
       count(*)
FROM fct_case GROUP BY case_id, case_number HAVING count(*) > 1
UNION ALL
SELECT 'fct_lead', 'lead_id,lead_lifecycle_stage',
       coalesce(CAST(lead_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(lead_lifecycle_stage AS VARCHAR), 'NULL'),
       count(*)
FROM fct_lead GROUP BY lead_id, lead_lifecycle_stage HAVING count(*) > 1
