-- Staged product: every column as stored, with the key renamed.
SELECT * RENAME (id AS product_id) FROM product
