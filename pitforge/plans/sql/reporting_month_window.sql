-- The five newest usable monthly reports per auction, only when all five exist.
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
),
mc AS (SELECT code, month, revenue, yoy FROM (
         SELECT *, row_number() OVER (PARTITION BY code, month ORDER BY reported DESC NULLS LAST, revenue DESC NULLS LAST, yoy DESC NULLS LAST) AS rn
         FROM monthly_revenue) WHERE rn = 1 AND revenue IS NOT NULL),
months AS (SELECT k.code, k.bid_start, i + 1 AS pos,
                  date_trunc('month', k.as_of)::DATE + to_months((CASE WHEN day(k.as_of) <= 10 THEN -2 ELSE -1 END) - (4 - i)) AS month
           FROM keys k, range(5) t(i)),
win AS (SELECT m.code, m.bid_start, m.pos, m.month, c.revenue, c.yoy FROM months m JOIN mc c ON c.code = m.code AND c.month = m.month)
SELECT code, bid_start, pos::INT AS pos, month::DATE AS month, revenue, yoy FROM win
WHERE (code, bid_start) IN (SELECT code, bid_start FROM win GROUP BY 1, 2 HAVING count(*) = 5)
