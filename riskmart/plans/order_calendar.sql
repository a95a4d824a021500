SELECT id AS order_ID, created_at, ts::DATE AS created_date, year(ts)::INT AS created_year, month(ts)::INT AS created_month,
       week(ts)::INT AS created_week, strftime(ts, '%a') AS created_day, hour(ts)::INT AS created_hour
FROM (SELECT id, created_at, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS ts FROM (SELECT DISTINCT * FROM eshop_orders))
