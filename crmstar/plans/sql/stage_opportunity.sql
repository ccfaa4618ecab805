-- Staged crm_opportunity: every column as stored, with the key renamed.
SELECT * RENAME (id AS opportunity_id) FROM crm_opportunity
