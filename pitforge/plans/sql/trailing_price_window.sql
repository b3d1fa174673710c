-- The last ten current bars strictly before each auction's as_of, from the previous month on.
WITH cleaned AS (
  SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start, fetched_at, listing_date,
         CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
         CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END AS market,
         CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END AS issue_type
  FROM auctions
), keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM cleaned
  WHERE cancelled IS DISTINCT FROM 'Y'
    AND ((CASE WHEN market LIKE '%初上市%' THEN '初上市' WHEN market LIKE '%初上櫃%' THEN '初上櫃' ELSE issue_type END) LIKE '%初上市%'
      OR (CASE WHEN market LIKE '%初上市%' THEN '初上市' WHEN market LIKE '%初上櫃%' THEN '初上櫃' ELSE issue_type END) LIKE '%初上櫃%')
), bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY fetched_at DESC, shares DESC NULLS LAST, amount DESC NULLS LAST,
                                 high DESC NULLS LAST, low DESC NULLS LAST, avg_price DESC NULLS LAST, trades DESC NULLS LAST) AS rn
    FROM daily_bars) WHERE rn = 1),
win AS (SELECT k.code, k.bid_start, b.date, b.avg_price, b.shares, b.trades,
               row_number() OVER (PARTITION BY k.code, k.bid_start ORDER BY b.date DESC) AS pos
        FROM keys k JOIN bars b ON b.code = k.code
         AND b.date >= date_trunc('month', k.as_of - INTERVAL 1 MONTH) AND b.date < k.as_of)
SELECT code, bid_start, date, pos::INT AS pos, avg_price, shares, trades FROM win WHERE pos <= 10
