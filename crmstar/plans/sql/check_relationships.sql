-- Child key values with no parent row, with the number of child rows carrying them.
SELECT 'stage_case_history' AS model, 'caseid' AS column_name, CAST(x.caseid AS VARCHAR) AS value, count(*) AS occurrences FROM case_history x WHERE x.caseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_case p WHERE p.id = x.caseid) GROUP BY x.caseid
UNION ALL
SELECT 'stage_contact' AS model, 'accountid' AS column_name, CAST(x.accountid AS VARCHAR) AS value, count(*) AS occurrences FROM crm_contact x WHERE x.accountid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_account p WHERE p.id = x.accountid) GROUP BY x.accountid
UNION ALL
SELECT 'stage_opportunity' AS model, 'accountid' AS column_name, CAST(x.accountid AS VARCHAR) AS value, count(*) AS occurrences FROM crm_opportunity x WHERE x.accountid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_account p WHERE p.id = x.accountid) GROUP BY x.accountid
UNION ALL
SELECT 'stage_opportunity_history' AS model, 'opportunityid' AS column_name, CAST(x.opportunityid AS VARCHAR) AS value, count(*) AS occurrences FROM opportunity_history x WHERE x.opportunityid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_opportunity p WHERE p.id = x.opportunityid) GROUP BY x.opportunityid
UNION ALL
SELECT 'dim_account' AS model, 'owner_id' AS column_name, CAST(x.owner_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_account x WHERE x.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_id = x.owner_id) GROUP BY x.owner_id
UNION ALL
SELECT 'dim_contact' AS model, 'account_id' AS column_name, CAST(x.account_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_contact x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_id = x.account_id) GROUP BY x.account_id
UNION ALL
SELECT 'fct_opportunity' AS model, 'account_id' AS column_name, CAST(x.account_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_opportunity x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_id = x.account_id) GROUP BY x.account_id
UNION ALL
SELECT 'fct_case' AS model, 'account_id' AS column_name, CAST(x.account_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_case x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_id = x.account_id) GROUP BY x.account_id
UNION ALL
SELECT 'fct_opportunity' AS model, 'account_sk' AS column_name, CAST(x.account_sk AS VARCHAR) AS value, count(*) AS occurrences FROM fct_opportunity x WHERE x.account_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_sk = x.account_sk) GROUP BY x.account_sk
UNION ALL
SELECT 'fct_case' AS model, 'account_sk' AS column_name, CAST(x.account_sk AS VARCHAR) AS value, count(*) AS occurrences FROM fct_case x WHERE x.account_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_sk = x.account_sk) GROUP BY x.account_sk
UNION ALL
SELECT 'fct_opportunity' AS model, 'owner_sk' AS column_name, CAST(x.owner_sk AS VARCHAR) AS value, count(*) AS occurrences FROM fct_opportunity x WHERE x.owner_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_sk = x.owner_sk) GROUP BY x.owner_sk
UNION ALL
SELECT 'fct_lead' AS model, 'owner_sk' AS column_name, CAST(x.owner_sk AS VARCHAR) AS value, count(*) AS occurrences FROM fct_lead x WHERE x.owner_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_sk = x.owner_sk) GROUP BY x.owner_sk
