-- Latest delivery per auction key with the number of delivered copies.
WITH a AS (SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start, fetched_at, floor_price FROM auctions),
r AS (SELECT *, row_number() OVER (PARTITION BY code, bid_start ORDER BY fetched_at DESC, floor_price DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY code, bid_start) AS copies FROM a)
SELECT code, bid_start, fetched_at, copies, floor_price FROM r WHERE rn = 1
