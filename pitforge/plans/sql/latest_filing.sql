-- Newest usable filing uploaded strictly before each auction's as_of.
WITH keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM (
    SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start,
           CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
           CASE WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上市%' THEN '初上市' WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上櫃%' THEN '初上櫃' ELSE CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END END AS issue_type
    FROM auctions)
  WHERE cancelled IS DISTINCT FROM 'Y' AND (issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%')
), days AS (SELECT DISTINCT as_of FROM keys),
f AS (SELECT *, max(CASE WHEN scope LIKE '%IFRSs合併財報%' THEN 1 ELSE 0 END) OVER (PARTITION BY code, index_year) AS hc FROM filings),
u AS (SELECT * FROM f WHERE (hc = 1 AND scope LIKE '%IFRSs合併財報%') OR (hc = 0 AND scope LIKE '%IFRSs個別財報%')),
cand AS (SELECT k.code, k.bid_start, u.index_year, u.row_no, u.period, u.scope, u.uploaded,
                row_number() OVER (PARTITION BY k.code, k.bid_start ORDER BY u.uploaded DESC, u.index_year DESC, u.row_no ASC) AS rn
         FROM keys k JOIN u ON u.code = k.code AND u.index_year IN (year(k.as_of), year(k.as_of) - 1)
         WHERE u.uploaded < k.as_of),
lf AS (SELECT code, bid_start, index_year, row_no, period, scope, uploaded FROM cand WHERE rn = 1)
SELECT * FROM lf
