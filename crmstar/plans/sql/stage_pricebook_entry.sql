-- Staged pricebook_entry: every column as stored, with the key renamed.
SELECT * RENAME (id AS pricebook_entry_id) FROM pricebook_entry
