-- Rows where a declared not-null raw column is NULL.
SELECT 'crm_account' AS table_name, 'id' AS column_name, id AS row_id FROM crm_account WHERE id IS NULL
UNION ALL
SELECT 'campaign' AS table_name, 'id' AS column_name, id AS row_id FROM campaign WHERE id IS NULL
UNION ALL
SELECT 'crm_case' AS table_name, 'id' AS column_name, id AS row_id FROM crm_case WHERE id IS NULL
UNION ALL
SELECT 'case_history' AS table_name, 'id' AS column_name, id AS row_id FROM case_history WHERE id IS NULL
UNION ALL
SELECT 'crm_contact' AS table_name, 'id' AS column_name, id AS row_id FROM crm_contact WHERE id IS NULL
UNION ALL
SELECT 'crm_lead' AS table_name, 'id' AS column_name, id AS row_id FROM crm_lead WHERE id IS NULL
UNION ALL
SELECT 'crm_opportunity' AS table_name, 'id' AS column_name, id AS row_id FROM crm_opportunity WHERE id IS NULL
UNION ALL
SELECT 'opportunity_history' AS table_name, 'id' AS column_name, id AS row_id FROM opportunity_history WHERE id IS NULL
UNION ALL
SELECT 'pricebook_entry' AS table_name, 'id' AS column_name, id AS row_id FROM pricebook_entry WHERE id IS NULL
UNION ALL
SELECT 'product' AS table_name, 'id' AS column_name, id AS row_id FROM product WHERE id IS NULL
UNION ALL
SELECT 'crm_user' AS table_name, 'id' AS column_name, id AS row_id FROM crm_user WHERE id IS NULL
UNION ALL
SELECT 'user_role' AS table_name, 'id' AS column_name, id AS row_id FROM user_role WHERE id IS NULL
UNION ALL SELECT 'crm_opportunity', 'accountid', id FROM crm_opportunity WHERE accountid IS NULL
UNION ALL SELECT 'case_history', 'caseid', id FROM case_history WHERE caseid IS NULL
UNION ALL SELECT 'opportunity_history', 'opportunityid', id FROM opportunity_history WHERE opportunityid IS NULL
UNION ALL SELECT 'crm_user', 'username', id FROM crm_user WHERE username IS NULL
