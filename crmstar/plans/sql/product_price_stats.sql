-- Per product id: live list-price statistics.
SELECT product2id, min(unitprice) AS min_unit_price, max(unitprice) AS max_unit_price,
       CAST(sum(unitprice) AS DOUBLE) / count(unitprice) AS avg_unit_price,
       count(*) AS pricebook_entry_count
FROM pricebook_entry
WHERE isactive AND NOT isdeleted
GROUP BY product2id
