-- Staged crm_lead: every column as stored, with the key renamed.
SELECT * RENAME (id AS lead_id) FROM crm_lead
