-- Declared-unique raw key values (and user names) seen more than once.
SELECT 'crm_account' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM crm_account WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'campaign' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM campaign WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'crm_case' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM crm_case WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'case_history' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM case_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'crm_contact' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM crm_contact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'crm_lead' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM crm_lead WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'crm_opportunity' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM crm_opportunity WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'opportunity_history' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM opportunity_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'pricebook_entry' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM pricebook_entry WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'crm_user' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM crm_user WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'user_role' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM user_role WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'crm_user', 'username', CAST(username AS VARCHAR), count(*) FROM crm_user WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
