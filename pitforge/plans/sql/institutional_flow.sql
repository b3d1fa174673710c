-- Mean net institutional buying over the ten flow dates before each as_of.
WITH keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM (
    SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start,
           CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
           CASE WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上市%' THEN '初上市' WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上櫃%' THEN '初上櫃' ELSE CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END END AS issue_type
    FROM auctions)
  WHERE cancelled IS DISTINCT FROM 'Y' AND (issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%')
), days AS (SELECT DISTINCT as_of FROM keys),
fdates AS (SELECT DISTINCT date FROM investor_flows),
win AS (SELECT d.as_of, f.date, row_number() OVER (PARTITION BY d.as_of ORDER BY f.date DESC) AS rk
        FROM days d JOIN fdates f ON f.date BETWEEN d.as_of - 41 AND d.as_of - 1),
kept AS (SELECT * FROM win WHERE rk BETWEEN 2 AND 11),
net AS (SELECT date, trim(name) AS name,
               sum(CASE WHEN buy IS NULL OR sell IS NULL THEN 0 ELSE (buy)::DOUBLE::DECIMAL(24,8) - (sell)::DOUBLE::DECIMAL(24,8) END) AS net
        FROM investor_flows GROUP BY 1, 2),
per AS (SELECT date, max(net) FILTER (WHERE name = 'Foreign_Investor') AS fi,
               max(net) FILTER (WHERE name = 'Investment_Trust') AS tr,
               max(net) FILTER (WHERE name = 'Dealer_Hedging') + max(net) FILTER (WHERE name = 'Dealer_self') AS de
        FROM net GROUP BY date)
SELECT d.as_of, avg(p.fi)::DOUBLE AS foreign_net, avg(p.tr)::DOUBLE AS trust_net, avg(p.de)::DOUBLE AS dealer_net
FROM days d LEFT JOIN kept k ON k.as_of = d.as_of LEFT JOIN per p ON p.date = k.date
GROUP BY d.as_of
