SELECT o.id AS order_ID, o.customer_id AS cust_ID, o.type,
       CASE WHEN o.type = '1' THEN 'New' WHEN o.type = '2' THEN 'Existing' END AS cust_type,
       o.eshop_id, s.name AS eshop_name
FROM (SELECT * FROM (SELECT DISTINCT * FROM eshop_orders) WHERE eshop_id IS NOT NULL AND eshop_id <> 1) o LEFT JOIN eshops s ON s.id = o.eshop_id
