-- Row counts of the four main sources and the NULL count of deal amounts.
SELECT 'row_count' AS check_name, 'crm_account' AS table_name, count(*) AS total_rows,
       CAST(NULL AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN 'warn' ELSE 'ok' END AS status
FROM crm_account
UNION ALL
SELECT 'row_count', 'crm_lead', count(*), NULL, CASE WHEN count(*) = 0 THEN 'warn' ELSE 'ok' END FROM crm_lead
UNION ALL
SELECT 'row_count', 'crm_case', count(*), NULL, CASE WHEN count(*) = 0 THEN 'warn' ELSE 'ok' END FROM crm_case
UNION ALL
SELECT 'row_count', 'crm_opportunity', count(*), NULL, CASE WHEN count(*) = 0 THEN 'warn' ELSE 'ok' END
FROM crm_opportunity
UNION ALL
SELECT 'amount_nulls', 'crm_opportunity', count(*), count(*) - count(amount),
       CASE WHEN count(*) - count(amount) > 0 THEN 'warn' ELSE 'ok' END
FROM crm_opportunity
