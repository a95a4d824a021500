SELECT id AS order_ID, ts AS created_at, CASE WHEN customer_id IS NOT NULL THEN count(*) OVER (PARTITION BY customer_id ORDER BY ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS customer_7d, CASE WHEN email IS NOT NULL THEN count(*) OVER (PARTITION BY email ORDER BY ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS email_7d,
       CASE WHEN phone IS NOT NULL THEN count(*) OVER (PARTITION BY phone ORDER BY ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS phone_7d, CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS ip_7d
FROM (SELECT id, customer_id, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(created_at, 1, 10) || ' ' || substr(created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END) AS ts, nullif(lower(trim(email)), '') AS email, nullif(trim(ip_address), '') AS ip,
             CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9 THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone
      FROM (SELECT DISTINCT * FROM eshop_orders))
WHERE ts IS NOT NULL
