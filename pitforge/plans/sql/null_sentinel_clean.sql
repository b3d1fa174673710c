-- Feed rows with sentinel text nulled and other text trimmed.
SELECT CASE WHEN code IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') END AS code, CASE WHEN name IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(name, '^[\s　]+|[\s　]+$', '', 'g') END AS name, CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END AS market, CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END AS issue_type,
       CASE WHEN auction_method IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(auction_method, '^[\s　]+|[\s　]+$', '', 'g') END AS auction_method, CASE WHEN underwriter IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(underwriter, '^[\s　]+|[\s　]+$', '', 'g') END AS underwriter, CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
       bid_start, fetched_at
FROM auctions
