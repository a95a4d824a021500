WITH l AS (SELECT order_id, regexp_replace(split_part(category_tree, ',', 1), '[{}]', '', 'g') AS category,
                  (CASE WHEN regexp_full_match(total_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(total_price AS DECIMAL(18,2)) END) AS price FROM order_goods WHERE (code IS NOT NULL AND NOT regexp_full_match(code, '([0-9]{5})|([0-9]{2})|(.DAR.*)|(.AKCE.*)|(.*KUPNAJISTO.*)|(.*LYMET.*)|(.*kupnajisto.*)|(.*lymet.*)|(S2P.*)|(.*MALL.*)') AND code NOT IN ('POSTOVNE', 'POJISTNE', 'DOPRAVA', 'S2OSOBNE', 'SLEVA', 'DELIVERY', 'BALNE', 'PRIPLATKY', '110054'))),
m AS (SELECT id, date_trunc('month', (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END))::DATE AS month FROM (SELECT DISTINCT * FROM eshop_orders))
SELECT category, month, count(*) AS lines, sum(price)::DECIMAL(20,2) AS amount
FROM l LEFT JOIN m ON m.id = l.order_id GROUP BY category, month
