-- Staged crm_account: every column as stored, with the key renamed.
SELECT * RENAME (id AS account_id) FROM crm_account
