-- Staged crm_user: every column as stored, with the key renamed.
SELECT * RENAME (id AS user_id) FROM crm_user
