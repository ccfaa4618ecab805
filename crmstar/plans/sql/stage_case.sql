-- Staged crm_case: every column as stored, with the key renamed.
SELECT * RENAME (id AS case_id) FROM crm_case
