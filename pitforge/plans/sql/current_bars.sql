-- One current row per (code, date): the latest fetch, and the number of distinct delivered versions.
WITH d AS (SELECT DISTINCT * FROM daily_bars),
r AS (SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY fetched_at DESC, shares DESC NULLS LAST, amount DESC NULLS LAST,
                                   high DESC NULLS LAST, low DESC NULLS LAST, avg_price DESC NULLS LAST, trades DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY code, date) AS versions FROM d)
SELECT code, date, shares, amount, high, low, avg_price, trades, fetched_at, versions FROM r WHERE rn = 1
