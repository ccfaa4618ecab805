-- Staged leads marked converted without a converted opportunity id.
SELECT id AS lead_id, isconverted, convertedopportunityid FROM crm_lead
WHERE isconverted AND convertedopportunityid IS NULL
