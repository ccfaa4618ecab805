-- Every declared check with its failure count and status: pass when nothing fails,
-- otherwise the check's severity.
WITH checks AS (
SELECT 'crm_account' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM crm_account WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'campaign' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM campaign WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_case' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM crm_case WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'case_history' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM case_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_contact' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM crm_contact WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_lead' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM crm_lead WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_opportunity' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM crm_opportunity WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_history' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM opportunity_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'pricebook_entry' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM pricebook_entry WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'product' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_user' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM crm_user WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'user_role' AS model, 'id' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT id FROM user_role WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_user' AS model, 'username' AS column_name, 'unique' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT username FROM crm_user WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_account' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_account WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'campaign' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM campaign WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_case' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_case WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'case_history' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM case_history WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_contact' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_contact WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_lead' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_lead WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_opportunity' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_opportunity WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_history' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM opportunity_history WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'pricebook_entry' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM pricebook_entry WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'product' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM product WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_user' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_user WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'user_role' AS model, 'id' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM user_role WHERE id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_opportunity' AS model, 'accountid' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_opportunity WHERE accountid IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'case_history' AS model, 'caseid' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM case_history WHERE caseid IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_history' AS model, 'opportunityid' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM opportunity_history WHERE opportunityid IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'crm_user' AS model, 'username' AS column_name, 'not_null' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_user WHERE username IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_stage_lookup' AS model, 'pipeline_phase' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT pipeline_phase) FROM opportunity_stage_lookup_map WHERE pipeline_phase IS NOT NULL AND pipeline_phase NOT IN ('Early', 'Mid', 'Late', 'Closed')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_enriched' AS model, 'pipeline_phase' AS column_name, 'accepted_values' AS test_name, 'warn' AS severity, CAST((SELECT count(DISTINCT pipeline_phase) FROM opportunity_enriched WHERE pipeline_phase IS NOT NULL AND pipeline_phase NOT IN ('Early', 'Mid', 'Late', 'Closed')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_enriched' AS model, 'opportunity_outcome' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT opportunity_outcome) FROM opportunity_enriched WHERE opportunity_outcome IS NOT NULL AND opportunity_outcome NOT IN ('Won', 'Lost', 'Open')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_outcome' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT opportunity_outcome) FROM fct_opportunity WHERE opportunity_outcome IS NOT NULL AND opportunity_outcome NOT IN ('Won', 'Lost', 'Open')) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'lead_enriched' AS model, 'lead_lifecycle_stage' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT lead_lifecycle_stage) FROM lead_enriched WHERE lead_lifecycle_stage IS NOT NULL AND lead_lifecycle_stage NOT IN ('Converted', 'Deleted', 'Active')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_lifecycle_stage' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT lead_lifecycle_stage) FROM fct_lead WHERE lead_lifecycle_stage IS NOT NULL AND lead_lifecycle_stage NOT IN ('Converted', 'Deleted', 'Active')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_type' AS column_name, 'accepted_values' AS test_name, 'warn' AS severity, CAST((SELECT count(DISTINCT account_type) FROM dim_account WHERE account_type IS NOT NULL AND account_type NOT IN ('Customer - Direct', 'Customer - Channel')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_tier' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT account_tier) FROM dim_account WHERE account_tier IS NOT NULL AND account_tier NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Other')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'company_size' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT company_size) FROM dim_account WHERE company_size IS NOT NULL AND company_size NOT IN ('Large', 'Medium', 'Small', 'Unknown')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'preferred_contact_method' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT preferred_contact_method) FROM dim_contact WHERE preferred_contact_method IS NOT NULL AND preferred_contact_method NOT IN ('Email', 'Phone', 'Mobile', 'None')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'price_range' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT price_range) FROM dim_product WHERE price_range IS NOT NULL AND price_range NOT IN ('Premium', 'Standard', 'Budget', 'Unpriced')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'deal_size_category' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT deal_size_category) FROM fct_opportunity WHERE deal_size_category IS NOT NULL AND deal_size_category NOT IN ('Small', 'Medium', 'Large', 'Unknown')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'priority' AS column_name, 'accepted_values' AS test_name, 'warn' AS severity, CAST((SELECT count(DISTINCT priority) FROM fct_case WHERE priority IS NOT NULL AND priority NOT IN ('Low', 'Medium', 'High', 'Critical')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'resolution_speed' AS column_name, 'accepted_values' AS test_name, 'error' AS severity, CAST((SELECT count(DISTINCT resolution_speed) FROM fct_case WHERE resolution_speed IS NOT NULL AND resolution_speed NOT IN ('Fast', 'Normal', 'Slow', 'Open')) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_case_history' AS model, 'caseid' AS column_name, 'relationships' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM case_history x WHERE x.caseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_case p WHERE p.id = x.caseid)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_contact' AS model, 'accountid' AS column_name, 'relationships' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_contact x WHERE x.accountid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_account p WHERE p.id = x.accountid)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity' AS model, 'accountid' AS column_name, 'relationships' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_opportunity x WHERE x.accountid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_account p WHERE p.id = x.accountid)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity_history' AS model, 'opportunityid' AS column_name, 'relationships' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM opportunity_history x WHERE x.opportunityid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_opportunity p WHERE p.id = x.opportunityid)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'owner_id' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_account x WHERE x.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_id = x.owner_id)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'account_id' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_contact x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'account_id' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'account_id' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'account_sk' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity x WHERE x.account_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_sk = x.account_sk)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'account_sk' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case x WHERE x.account_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_sk = x.account_sk)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'owner_sk' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity x WHERE x.owner_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_sk = x.owner_sk)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'owner_sk' AS column_name, 'relationships' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead x WHERE x.owner_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_sk = x.owner_sk)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity_history' AS model, 'opportunity_history_id,opportunityid' AS column_name, 'unique_combination' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT 1 FROM opportunity_history GROUP BY id, opportunityid HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_id,account_name' AS column_name, 'unique_combination' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT 1 FROM dim_account GROUP BY account_id, account_name HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_id,fiscal_year,fiscal_quarter' AS column_name, 'unique_combination' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT 1 FROM fct_opportunity GROUP BY opportunity_id, fiscal_year, fiscal_quarter HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_id,case_number' AS column_name, 'unique_combination' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT 1 FROM fct_case GROUP BY case_id, case_number HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_id,lead_lifecycle_stage' AS column_name, 'unique_combination' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT 1 FROM fct_lead GROUP BY lead_id, lead_lifecycle_stage HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity' AS model, 'amount' AS column_name, 'positive' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_opportunity WHERE amount <= 0) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity' AS model, 'probability' AS column_name, 'positive' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM crm_opportunity WHERE probability <= 0) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'probability' AS column_name, 'between' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE probability < 0 OR probability > 100) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'hours_to_resolve' AS column_name, 'between' AS test_name, 'warn' AS severity, CAST((SELECT count(*) FROM fct_case WHERE hours_to_resolve < 0 OR hours_to_resolve > 8760) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_status_lookup' AS model, 'lead_status' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT lead_status FROM lead_status_lookup_map WHERE lead_status IS NOT NULL GROUP BY lead_status HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_status_lookup' AS model, 'sort_order' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT sort_order FROM lead_status_lookup_map WHERE sort_order IS NOT NULL GROUP BY sort_order HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_status_lookup' AS model, 'lead_status' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM lead_status_lookup_map WHERE lead_status IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_status_lookup' AS model, 'status_label' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM lead_status_lookup_map WHERE status_label IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_status_lookup' AS model, 'sort_order' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM lead_status_lookup_map WHERE sort_order IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_stage_lookup' AS model, 'stage_name' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT stage_name FROM opportunity_stage_lookup_map WHERE stage_name IS NOT NULL GROUP BY stage_name HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_stage_lookup' AS model, 'sort_order' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT sort_order FROM opportunity_stage_lookup_map WHERE sort_order IS NOT NULL GROUP BY sort_order HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_stage_lookup' AS model, 'stage_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM opportunity_stage_lookup_map WHERE stage_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_stage_lookup' AS model, 'pipeline_phase' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM opportunity_stage_lookup_map WHERE pipeline_phase IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_stage_lookup' AS model, 'sort_order' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM opportunity_stage_lookup_map WHERE sort_order IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_enriched' AS model, 'opportunity_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT opportunity_id FROM opportunity_enriched WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_enriched' AS model, 'opportunity_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM opportunity_enriched WHERE opportunity_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_enriched' AS model, 'opportunity_outcome' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM opportunity_enriched WHERE opportunity_outcome IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'opportunity_enriched' AS model, 'accountid' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM opportunity_enriched WHERE accountid IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'case_enriched' AS model, 'case_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT case_id FROM case_enriched WHERE case_id IS NOT NULL GROUP BY case_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'case_enriched' AS model, 'case_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM case_enriched WHERE case_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'case_enriched' AS model, 'case_status' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM case_enriched WHERE case_status IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_enriched' AS model, 'lead_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT lead_id FROM lead_enriched WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_enriched' AS model, 'lead_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM lead_enriched WHERE lead_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'lead_enriched' AS model, 'lead_lifecycle_stage' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM lead_enriched WHERE lead_lifecycle_stage IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT account_sk FROM dim_account WHERE account_sk IS NOT NULL GROUP BY account_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT account_id FROM dim_account WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_account WHERE account_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_account WHERE account_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'account_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_account WHERE account_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_account' AS model, 'owner_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_account WHERE owner_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'contact_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT contact_sk FROM dim_contact WHERE contact_sk IS NOT NULL GROUP BY contact_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'contact_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT contact_id FROM dim_contact WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'contact_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_contact WHERE contact_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'contact_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_contact WHERE contact_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'full_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_contact WHERE full_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_contact' AS model, 'is_contactable' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_contact WHERE is_contactable IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'user_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT user_sk FROM dim_user WHERE user_sk IS NOT NULL GROUP BY user_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'user_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT user_id FROM dim_user WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'username' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT username FROM dim_user WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'user_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE user_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'user_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE user_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'full_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE full_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'username' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE username IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'is_active' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE is_active IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'is_manager' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE is_manager IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_user' AS model, 'is_standard_active_user' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_user WHERE is_standard_active_user IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_campaign' AS model, 'campaign_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT campaign_sk FROM dim_campaign WHERE campaign_sk IS NOT NULL GROUP BY campaign_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_campaign' AS model, 'campaign_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_campaign' AS model, 'campaign_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_campaign WHERE campaign_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_campaign' AS model, 'campaign_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_campaign WHERE campaign_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_campaign' AS model, 'campaign_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_campaign WHERE campaign_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_campaign' AS model, 'is_over_budget' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_campaign WHERE is_over_budget IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'product_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT product_sk FROM dim_product WHERE product_sk IS NOT NULL GROUP BY product_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'product_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'product_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_product WHERE product_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'product_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_product WHERE product_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'product_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_product WHERE product_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'is_active' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_product WHERE is_active IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_product' AS model, 'has_active_pricing' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_product WHERE has_active_pricing IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_date' AS model, 'date_day' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'dim_date' AS model, 'date_day' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_date WHERE date_day IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT opportunity_sk FROM fct_opportunity WHERE opportunity_sk IS NOT NULL GROUP BY opportunity_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT opportunity_id FROM fct_opportunity WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id HAVING count(*) > 1)) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE opportunity_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE opportunity_id IS NULL) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'account_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE account_id IS NULL) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_outcome' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE opportunity_outcome IS NULL) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'is_closed' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE is_closed IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'is_won' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE is_won IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'loaded_at' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE loaded_at IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, 'model_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE model_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT case_sk FROM fct_case WHERE case_sk IS NOT NULL GROUP BY case_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT case_id FROM fct_case WHERE case_id IS NOT NULL GROUP BY case_id HAVING count(*) > 1)) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_number' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT case_number FROM fct_case WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE case_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE case_id IS NULL) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_number' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE case_number IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'case_status' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE case_status IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'is_closed' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE is_closed IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'loaded_at' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE loaded_at IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, 'model_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE model_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_sk' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT lead_sk FROM fct_lead WHERE lead_sk IS NOT NULL GROUP BY lead_sk HAVING count(*) > 1)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_id' AS column_name, 'unique' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT lead_id FROM fct_lead WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1)) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_sk' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE lead_sk IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_id' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE lead_id IS NULL) AS BIGINT) AS failures, true AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_status' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE lead_status IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'lead_lifecycle_stage' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE lead_lifecycle_stage IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'is_converted' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE is_converted IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'loaded_at' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE loaded_at IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, 'model_name' AS column_name, 'not_null' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE model_name IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity' AS model, CAST(NULL AS VARCHAR) AS column_name, 'won_without_amount' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM crm_opportunity WHERE iswon AND (amount IS NULL OR amount <= 0)) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_opportunity' AS model, CAST(NULL AS VARCHAR) AS column_name, 'negative_amounts' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM crm_opportunity WHERE amount < 0) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'stage_lead' AS model, CAST(NULL AS VARCHAR) AS column_name, 'converted_without_opportunity' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM crm_lead WHERE isconverted AND convertedopportunityid IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_lead' AS model, CAST(NULL AS VARCHAR) AS column_name, 'fct_converted_without_opportunity' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_lead WHERE is_converted AND converted_opportunity_id IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_case' AS model, CAST(NULL AS VARCHAR) AS column_name, 'closed_case_without_date' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_case WHERE is_closed AND closed_at IS NULL) AS BIGINT) AS failures, false AS is_critical
UNION ALL
SELECT 'fct_opportunity' AS model, CAST(NULL AS VARCHAR) AS column_name, 'far_future_close' AS test_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_opportunity WHERE close_date > DATE '2029-02-01') AS BIGINT) AS failures, false AS is_critical
)
SELECT model, column_name, test_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status, is_critical
FROM checks
