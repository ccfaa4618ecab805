-- Staged case_history: every column as stored, with the key renamed.
SELECT * RENAME (id AS case_history_id) FROM case_history
