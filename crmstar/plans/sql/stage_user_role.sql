-- Staged user_role: every column as stored, with the key renamed.
SELECT * RENAME (id AS user_role_id) FROM user_role
