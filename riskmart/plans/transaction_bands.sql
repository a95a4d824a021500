WITH t AS (
  SELECT CARD_NUM, CASE WHEN regexp_full_match(TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TRN_COUNT AS BIGINT) END AS n
  FROM card_trn_totals),
g AS (SELECT CARD_NUM, sum(n) AS n FROM t GROUP BY CARD_NUM),
d AS (SELECT c.CARD_NUM, coalesce(g.n, 0)::BIGINT AS n
      FROM (SELECT DISTINCT CARD_NUM FROM debit_cards WHERE CARD_NUM IS NOT NULL) c LEFT JOIN g USING (CARD_NUM)),
k AS (SELECT DISTINCT CARD_NUM, CASE WHEN regexp_full_match(TOTAL_TRN_COUNT, '-?[0-9]+') THEN TRY_CAST(TOTAL_TRN_COUNT AS BIGINT) END AS n
      FROM credit_cards WHERE CARD_NUM IS NOT NULL AND CARD_NUM NOT IN (SELECT CARD_NUM FROM d)),
c AS (SELECT * FROM d UNION ALL SELECT * FROM k)
SELECT CARD_NUM, n AS TOTAL_TRN_COUNT,
       CASE WHEN n <= 0 OR n IS NULL THEN NULL WHEN n <= 3 THEN '1-3' WHEN n <= 5 THEN '4-5' WHEN n <= 10 THEN '6-10'
            WHEN n <= 15 THEN '11-15' WHEN n <= 20 THEN '16-20' WHEN n <= 30 THEN '21-30' WHEN n <= 45 THEN '31-45'
            WHEN n <= 60 THEN '46-60' WHEN n <= 90 THEN '61-90' WHEN n <= 200 THEN '91-200' WHEN n <= 1000 THEN '200-1000'
            ELSE '1000+' END AS TRN_BINS
FROM c
