-- Uncancelled first-listing feed rows with the issue type normalised from the market.
WITH c AS (SELECT CASE WHEN code IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') END AS code, bid_start, CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END AS market, CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END AS issue_type,
                  CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled, fetched_at FROM auctions),
t AS (SELECT code, bid_start, market, CASE WHEN market LIKE '%初上市%' THEN '初上市' WHEN market LIKE '%初上櫃%' THEN '初上櫃' ELSE issue_type END AS issue_type,
             fetched_at FROM c WHERE cancelled IS DISTINCT FROM 'Y')
SELECT * FROM t WHERE issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%'
