SELECT v.validator_slug, v.validator_config_id, date_trunc('month', (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') THEN TRY_CAST(regexp_replace(substr(r.created_at, 1, 10) || ' ' || substr(r.created_at, 12), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) END))::DATE AS month,
       count(*) AS results, count(*) FILTER (WHERE v.result = '2') AS failed, count(*) FILTER (WHERE v.result = '8') AS errors
FROM validator_results v LEFT JOIN validator_runs r ON r.id = v.validator_set_result_id
GROUP BY 1, 2, 3
