WITH t AS (
  SELECT CARD_NUM,
         CASE WHEN regexp_full_match(TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TRN_COUNT AS BIGINT) END AS n,
         CASE WHEN regexp_full_match(replace(TRN_AMT, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN round_even(TRY_CAST(replace(TRN_AMT, ',', '.') AS DECIMAL(38,10)), 2) END AS a
  FROM card_trn_totals),
g AS (SELECT CARD_NUM, sum(n) AS n, sum(a) AS a FROM t GROUP BY CARD_NUM),
d AS (
  SELECT c.CARD_NUM, coalesce(g.n, 0)::BIGINT AS n, coalesce(trunc(g.a), 0)::DECIMAL(38,0) AS a
  FROM (SELECT DISTINCT CARD_NUM FROM debit_cards WHERE CARD_NUM IS NOT NULL) c LEFT JOIN g USING (CARD_NUM)),
k AS (
  SELECT DISTINCT CARD_NUM,
         CASE WHEN regexp_full_match(TOTAL_TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TOTAL_TRN_COUNT AS BIGINT) END AS n,
         CASE WHEN regexp_full_match(replace(TOTAL_TRN_AMT, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN trunc(TRY_CAST(replace(TOTAL_TRN_AMT, ',', '.') AS DECIMAL(38,10)))::DECIMAL(38,0) END AS a
  FROM credit_cards WHERE CARD_NUM IS NOT NULL AND CARD_NUM NOT IN (SELECT CARD_NUM FROM d)),
cards AS (SELECT * FROM d UNION ALL SELECT * FROM k),
r AS (
  SELECT CARD_NUM,
         n, CASE WHEN n IS NOT NULL THEN 2 * (count(n) OVER (ORDER BY n RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               - count(*) OVER (PARTITION BY n)) + count(*) OVER (PARTITION BY n) + 1 END AS num_n,
         2 * count(n) OVER () AS den_n,
         a, CASE WHEN a IS NOT NULL THEN 2 * (count(a) OVER (ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               - count(*) OVER (PARTITION BY a)) + count(*) OVER (PARTITION BY a) + 1 END AS num_a,
         2 * count(a) OVER () AS den_a
  FROM cards)
SELECT CARD_NUM,
       ((num_n * 10) // den_n + CASE WHEN 2 * ((num_n * 10) % den_n) > den_n
             OR (2 * ((num_n * 10) % den_n) = den_n AND ((num_n * 10) // den_n) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS TRN_PERCENTILE_RANK,
       ((num_a * 10) // den_a + CASE WHEN 2 * ((num_a * 10) % den_a) > den_a
             OR (2 * ((num_a * 10) % den_a) = den_a AND ((num_a * 10) // den_a) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS TRN_AMT_PERCENTILE_RANK
FROM r
