-- Distinct non-NULL manager ids.
SELECT DISTINCT managerid FROM crm_user WHERE managerid IS NOT NULL
