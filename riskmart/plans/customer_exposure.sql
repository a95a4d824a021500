WITH o AS (SELECT customer_id, count(*) AS orders,
            sum((CASE WHEN regexp_full_match(debt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(debt AS DECIMAL(18,2)) END)) FILTER (WHERE payment_state IS DISTINCT FROM '2')::DECIMAL(20,2) AS open_debt
          FROM (SELECT DISTINCT * FROM eshop_orders) WHERE customer_id IS NOT NULL GROUP BY customer_id),
l AS (SELECT customer_id, price_limit, available_limit FROM
      (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn FROM points_changes WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(o.customer_id, l.customer_id) AS customer_id, coalesce(o.orders, 0) AS orders, o.open_debt,
       l.price_limit AS latest_limit, l.available_limit AS latest_available
FROM o FULL OUTER JOIN l ON l.customer_id = o.customer_id
