WITH c AS (SELECT customer_id, ts, arg_max(price_limit, id) AS price_limit
           FROM (SELECT customer_id, id, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS ts, (CASE WHEN regexp_full_match(trim(price_limit), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(price_limit) AS DECIMAL(18,2)) END) AS price_limit FROM points_changes)
           WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND price_limit IS NOT NULL GROUP BY customer_id, ts),
s AS (SELECT *, lag(price_limit) OVER (PARTITION BY customer_id ORDER BY ts) IS DISTINCT FROM price_limit AS starts FROM c),
p AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY ts) AS period FROM s)
SELECT customer_id, min(ts) AS valid_from, lead(min(ts)) OVER (PARTITION BY customer_id ORDER BY period) AS valid_to, price_limit, count(*) AS changes
FROM p GROUP BY customer_id, period, price_limit
