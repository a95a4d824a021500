WITH l AS (
  SELECT order_id, id, name, category_tree, (CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(total_price) AS DECIMAL(38,0)) END) AS price
  FROM order_goods WHERE (code IS NOT NULL AND NOT regexp_full_match(code, '([0-9]{5})|([0-9]{2})|(.DAR.*)|(.AKCE.*)|(.*KUPNAJISTO.*)|(.*LYMET.*)|(.*kupnajisto.*)|(.*lymet.*)|(S2P.*)|(.*MALL.*)') AND code NOT IN ('POSTOVNE', 'POJISTNE', 'DOPRAVA', 'S2OSOBNE', 'SLEVA', 'DELIVERY', 'BALNE', 'PRIPLATKY', '110054'))),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, id) AS rn,
             count(*) OVER (PARTITION BY order_id) AS cnt, max(price) OVER (PARTITION BY order_id) AS mx FROM l)
SELECT order_id, cnt AS main_items_count, mx AS main_item_price, replace(name, ';', '|') AS main_item_name,
       replace(category_tree, ';', '|') AS main_item_category_tree
FROM r WHERE rn = 1
