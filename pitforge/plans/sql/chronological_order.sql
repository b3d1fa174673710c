-- Global 0-based position of every auction by (bid_start, code).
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
)
SELECT code, bid_start, (row_number() OVER (ORDER BY bid_start, code) - 1)::BIGINT AS seq FROM keys
