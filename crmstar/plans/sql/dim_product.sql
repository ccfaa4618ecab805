-- Products with live price statistics, price band and price spread.
WITH p AS (
  SELECT p.*, s.min_unit_price, s.max_unit_price, s.avg_unit_price, s.pricebook_entry_count,
         CAST((s.max_unit_price - s.min_unit_price) * 100 AS HUGEINT) AS spread_n,
         CAST(s.max_unit_price * 100 AS HUGEINT) AS max_d
  FROM product p
  LEFT JOIN product_price_stats s ON p.id = s.product2id
)
SELECT
  md5(p.id) AS product_sk, p.id AS product_id, p.name AS product_name,
  p.productcode AS product_code, p.stockkeepingunit AS sku, p.family AS product_family,
  p.type AS product_type, p.productclass AS product_class,
  p.quantityunitofmeasure AS unit_of_measure, p.description, p.isactive AS is_active,
  p.isarchived AS is_archived, p.min_unit_price, p.max_unit_price, p.avg_unit_price,
  p.pricebook_entry_count, p.createddate AS created_at, p.lastmodifieddate AS last_modified_at,
  CASE WHEN p.avg_unit_price >= 10000 THEN 'Premium' WHEN p.avg_unit_price >= 1000 THEN 'Standard'
       WHEN p.avg_unit_price > 0 THEN 'Budget' ELSE 'Unpriced' END AS price_range,
  coalesce(p.pricebook_entry_count > 0, false) AS has_active_pricing,
  CASE WHEN p.max_unit_price > 0 THEN CAST(sign(p.spread_n)
       * ((abs(p.spread_n) * 20000 + p.max_d) // (2 * p.max_d)) AS DOUBLE) / 100.0
  END AS price_variance_pct
FROM p
