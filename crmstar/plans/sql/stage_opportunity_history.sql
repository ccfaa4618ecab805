-- Staged opportunity_history: every column as stored, with the key renamed.
SELECT * RENAME (id AS opportunity_history_id) FROM opportunity_history
