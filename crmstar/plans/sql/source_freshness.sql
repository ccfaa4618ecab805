-- Age of the newest load stamp of every raw table: pass up to 24 hours, warn up to 48.
WITH m AS (
  SELECT 'crm_account' AS source_name, max(systemmodstamp) AS max_loaded_at FROM crm_account
  UNION ALL
  SELECT 'campaign' AS source_name, max(systemmodstamp) AS max_loaded_at FROM campaign
  UNION ALL
  SELECT 'crm_case' AS source_name, max(systemmodstamp) AS max_loaded_at FROM crm_case
  UNION ALL
  SELECT 'case_history' AS source_name, max(systemmodstamp) AS max_loaded_at FROM case_history
  UNION ALL
  SELECT 'crm_contact' AS source_name, max(systemmodstamp) AS max_loaded_at FROM crm_contact
  UNION ALL
  SELECT 'crm_lead' AS source_name, max(systemmodstamp) AS max_loaded_at FROM crm_lead
  UNION ALL
  SELECT 'crm_opportunity' AS source_name, max(systemmodstamp) AS max_loaded_at FROM crm_opportunity
  UNION ALL
  SELECT 'opportunity_history' AS source_name, max(systemmodstamp) AS max_loaded_at FROM opportunity_history
  UNION ALL
  SELECT 'pricebook_entry' AS source_name, max(systemmodstamp) AS max_loaded_at FROM pricebook_entry
  UNION ALL
  SELECT 'product' AS source_name, max(systemmodstamp) AS max_loaded_at FROM product
  UNION ALL
  SELECT 'crm_user' AS source_name, max(systemmodstamp) AS max_loaded_at FROM crm_user
  UNION ALL
  SELECT 'user_role' AS source_name, max(systemmodstamp) AS max_loaded_at FROM user_role
), a AS (
  SELECT source_name, max_loaded_at,
         CAST(epoch_us(TIMESTAMP '2024-02-01 00:00:00') - epoch_us(max_loaded_at) AS DOUBLE)
           / 3600000000.0 AS age_hours
  FROM m
)
SELECT source_name, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM a
