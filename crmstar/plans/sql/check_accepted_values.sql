-- Values outside their allowed lists, with counts (NULL passes, text is exact).
SELECT 'opportunity_stage_lookup' AS model, 'pipeline_phase' AS column_name, CAST(pipeline_phase AS VARCHAR) AS value, count(*) AS occurrences FROM opportunity_stage_lookup_map WHERE pipeline_phase IS NOT NULL AND pipeline_phase NOT IN ('Early', 'Mid', 'Late', 'Closed') GROUP BY pipeline_phase
UNION ALL
SELECT 'opportunity_enriched' AS model, 'pipeline_phase' AS column_name, CAST(pipeline_phase AS VARCHAR) AS value, count(*) AS occurrences FROM opportunity_enriched WHERE pipeline_phase IS NOT NULL AND pipeline_phase NOT IN ('Early', 'Mid', 'Late', 'Closed') GROUP BY pipeline_phase
UNION ALL
SELECT 'opportunity_enriched' AS model, 'opportunity_outcome' AS column_name, CAST(opportunity_outcome AS VARCHAR) AS value, count(*) AS occurrences FROM opportunity_enriched WHERE opportunity_outcome IS NOT NULL AND opportunity_outcome NOT IN ('Won', 'Lost', 'Open') GROUP BY opportunity_outcome
UNION ALL
SELECT 'fct_opportunity' AS model, 'opportunity_outcome' AS column_name, CAST(opportunity_outcome AS VARCHAR) AS value, count(*) AS occurrences FROM fct_opportunity WHERE opportunity_outcome IS NOT NULL AND opportunity_outcome NOT IN ('Won', 'Lost', 'Open') GROUP BY opportunity_outcome
UNION ALL
SELECT 'lead_enriched' AS model, 'lead_lifecycle_stage' AS column_name, CAST(lead_lifecycle_stage AS VARCHAR) AS value, count(*) AS occurrences FROM lead_enriched WHERE lead_lifecycle_stage IS NOT NULL AND lead_lifecycle_stage NOT IN ('Converted', 'Deleted', 'Active') GROUP BY lead_lifecycle_stage
UNION ALL
SELECT 'fct_lead' AS model, 'lead_lifecycle_stage' AS column_name, CAST(lead_lifecycle_stage AS VARCHAR) AS value, count(*) AS occurrences FROM fct_lead WHERE lead_lifecycle_stage IS NOT NULL AND lead_lifecycle_stage NOT IN ('Converted', 'Deleted', 'Active') GROUP BY lead_lifecycle_stage
UNION ALL
SELECT 'dim_account' AS model, 'account_type' AS column_name, CAST(account_type AS VARCHAR) AS value, count(*) AS occurrences FROM dim_account WHERE account_type IS NOT NULL AND account_type NOT IN ('Customer - Direct', 'Customer - Channel') GROUP BY account_type
UNION ALL
SELECT 'dim_account' AS model, 'account_tier' AS column_name, CAST(account_tier AS VARCHAR) AS value, count(*) AS occurrences FROM dim_account WHERE account_tier IS NOT NULL AND account_tier NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Other') GROUP BY account_tier
UNION ALL
SELECT 'dim_account' AS model, 'company_size' AS column_name, CAST(company_size AS VARCHAR) AS value, count(*) AS occurrences FROM dim_account WHERE company_size IS NOT NULL AND company_size NOT IN ('Large', 'Medium', 'Small', 'Unknown') GROUP BY company_size
UNION ALL
SELECT 'dim_contact' AS model, 'preferred_contact_method' AS column_name, CAST(preferred_contact_method AS VARCHAR) AS value, count(*) AS occurrences FROM dim_contact WHERE preferred_contact_method IS NOT NULL AND preferred_contact_method NOT IN ('Email', 'Phone', 'Mobile', 'None') GROUP BY preferred_contact_method
UNION ALL
SELECT 'dim_product' AS model, 'price_range' AS column_name, CAST(price_range AS VARCHAR) AS value, count(*) AS occurrences FROM dim_product WHERE price_range IS NOT NULL AND price_range NOT IN ('Premium', 'Standard', 'Budget', 'Unpriced') GROUP BY price_range
UNION ALL
SELECT 'fct_opportunity' AS model, 'deal_size_category' AS column_name, CAST(deal_size_category AS VARCHAR) AS value, count(*) AS occurrences FROM fct_opportunity WHERE deal_size_category IS NOT NULL AND deal_size_category NOT IN ('Small', 'Medium', 'Large', 'Unknown') GROUP BY deal_size_category
UNION ALL
SELECT 'fct_case' AS model, 'priority' AS column_name, CAST(priority AS VARCHAR) AS value, count(*) AS occurrences FROM fct_case WHERE priority IS NOT NULL AND priority NOT IN ('Low', 'Medium', 'High', 'Critical') GROUP BY priority
UNION ALL
SELECT 'fct_case' AS model, 'resolution_speed' AS column_name, CAST(resolution_speed AS VARCHAR) AS value, count(*) AS occurrences FROM fct_case WHERE resolution_speed IS NOT NULL AND resolution_speed NOT IN ('Fast', 'Normal', 'Slow', 'Open') GROUP BY resolution_speed
