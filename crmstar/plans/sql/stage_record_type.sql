-- Staged record_type: every column as stored, with the key renamed.
SELECT * RENAME (id AS record_type_id) FROM record_type
