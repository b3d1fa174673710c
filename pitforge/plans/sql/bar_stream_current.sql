-- Current bar per (code, date) after streaming every delivery, with the number of deliveries received.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY fetched_at DESC, shares DESC NULLS LAST, amount DESC NULLS LAST,
                                        high DESC NULLS LAST, low DESC NULLS LAST, avg_price DESC NULLS LAST, trades DESC NULLS LAST) AS rn,
                  count(*) OVER (PARTITION BY code, date) AS deliveries FROM daily_bars)
SELECT code, date, shares, amount, high, low, avg_price, trades, fetched_at, deliveries FROM r WHERE rn = 1
