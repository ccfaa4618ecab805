-- Staged crm_contact: every column as stored, with the key renamed.
SELECT * RENAME (id AS contact_id) FROM crm_contact
