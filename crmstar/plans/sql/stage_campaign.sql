-- Staged campaign: every column as stored, with the key renamed.
SELECT * RENAME (id AS campaign_id) FROM campaign
