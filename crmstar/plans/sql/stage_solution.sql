-- Staged solution: every column as stored, with the key renamed.
SELECT * RENAME (id AS solution_id) FROM solution
