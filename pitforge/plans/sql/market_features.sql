-- The 14 market features per auction, joined on as_of.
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
inst AS (WITH keys AS (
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
GROUP BY d.as_of),
marg AS (WITH keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM (
    SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start,
           CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
           CASE WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上市%' THEN '初上市' WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上櫃%' THEN '初上櫃' ELSE CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END END AS issue_type
    FROM auctions)
  WHERE cancelled IS DISTINCT FROM 'Y' AND (issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%')
), days AS (SELECT DISTINCT as_of FROM keys),
mdates AS (SELECT DISTINCT date FROM margin_balances),
win AS (SELECT d.as_of, m.date, row_number() OVER (PARTITION BY d.as_of ORDER BY m.date DESC) AS rk
        FROM days d JOIN mdates m ON m.date BETWEEN d.as_of - 41 AND d.as_of - 1),
kept AS (SELECT * FROM win WHERE rk BETWEEN 2 AND 11),
per AS (SELECT date,
               avg((today_balance)::DOUBLE::DECIMAL(24,8) - (yesterday_balance)::DOUBLE::DECIMAL(24,8)) FILTER (WHERE trim(name) = 'MarginPurchase') AS ml,
               avg((today_balance)::DOUBLE::DECIMAL(24,8) - (yesterday_balance)::DOUBLE::DECIMAL(24,8)) FILTER (WHERE trim(name) = 'ShortSale') AS sl,
               avg((today_balance)::DOUBLE::DECIMAL(24,8) - (yesterday_balance)::DOUBLE::DECIMAL(24,8)) FILTER (WHERE trim(name) = 'MarginPurchaseMoney') AS ma
        FROM margin_balances GROUP BY date)
SELECT d.as_of, (CASE WHEN isinf((avg(p.ml))::DOUBLE) THEN (avg(p.ml))::DOUBLE ELSE round_even(((avg(p.ml))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS margin_lots_chg, (CASE WHEN isinf((avg(p.sl))::DOUBLE) THEN (avg(p.sl))::DOUBLE ELSE round_even(((avg(p.sl))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS short_lots_chg,
       (CASE WHEN isinf((avg(p.ma))::DOUBLE) THEN (avg(p.ma))::DOUBLE ELSE round_even(((avg(p.ma))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS margin_amount_chg
FROM days d LEFT JOIN kept k ON k.as_of = d.as_of LEFT JOIN per p ON p.date = k.date
GROUP BY d.as_of),
us AS (WITH keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM (
    SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start,
           CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
           CASE WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上市%' THEN '初上市' WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上櫃%' THEN '初上櫃' ELSE CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END END AS issue_type
    FROM auctions)
  WHERE cancelled IS DISTINCT FROM 'Y' AND (issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%')
), days AS (SELECT DISTINCT as_of FROM keys),
us AS (SELECT * FROM index_bars WHERE ticker IN ('^DJI', '^GSPC', '^IXIC', '^SOX')),
udates AS (SELECT DISTINCT date FROM us),
win AS (SELECT d.as_of, u.date, row_number() OVER (PARTITION BY d.as_of ORDER BY u.date DESC) AS rk
        FROM days d JOIN udates u ON u.date BETWEEN d.as_of - 41 AND d.as_of - 2),
kept AS (SELECT * FROM win WHERE rk BETWEEN 2 AND 11),
ends AS (SELECT as_of, min(rk) AS nr, max(rk) AS orank FROM kept GROUP BY as_of),
closes AS (SELECT date, max(close) FILTER (WHERE ticker = '^DJI') AS dji, max(close) FILTER (WHERE ticker = '^GSPC') AS spx,
                  max(close) FILTER (WHERE ticker = '^IXIC') AS nasdaq, max(close) FILTER (WHERE ticker = '^SOX') AS sox
           FROM us GROUP BY date),
nd AS (SELECT e.as_of, c.* FROM ends e JOIN kept k ON k.as_of = e.as_of AND k.rk = e.nr JOIN closes c ON c.date = k.date),
od AS (SELECT e.as_of, c.* FROM ends e JOIN kept k ON k.as_of = e.as_of AND k.rk = e.orank JOIN closes c ON c.date = k.date)
SELECT d.as_of, (CASE WHEN isinf(((CASE WHEN (o.dji) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.dji)) THEN NULL ELSE ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.dji) END) ELSE (((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (o.dji) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.dji)) THEN NULL ELSE ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.dji) END) ELSE (((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (o.dji) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.dji)) THEN NULL ELSE ((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.dji) END) ELSE (((CASE WHEN isinf((n.dji)::DOUBLE) OR isinf((o.dji)::DOUBLE) THEN (n.dji)::DOUBLE - (o.dji) ELSE ((n.dji)::DOUBLE::DECIMAL(24,8) - (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.dji)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS dji_pct,
       (CASE WHEN isinf(((CASE WHEN (o.spx) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.spx)) THEN NULL ELSE ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.spx) END) ELSE (((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (o.spx) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.spx)) THEN NULL ELSE ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.spx) END) ELSE (((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (o.spx) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.spx)) THEN NULL ELSE ((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.spx) END) ELSE (((CASE WHEN isinf((n.spx)::DOUBLE) OR isinf((o.spx)::DOUBLE) THEN (n.spx)::DOUBLE - (o.spx) ELSE ((n.spx)::DOUBLE::DECIMAL(24,8) - (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.spx)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS spx_pct,
       (CASE WHEN isinf(((CASE WHEN (o.nasdaq) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.nasdaq)) THEN NULL ELSE ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.nasdaq) END) ELSE (((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (o.nasdaq) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.nasdaq)) THEN NULL ELSE ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.nasdaq) END) ELSE (((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (o.nasdaq) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.nasdaq)) THEN NULL ELSE ((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.nasdaq) END) ELSE (((CASE WHEN isinf((n.nasdaq)::DOUBLE) OR isinf((o.nasdaq)::DOUBLE) THEN (n.nasdaq)::DOUBLE - (o.nasdaq) ELSE ((n.nasdaq)::DOUBLE::DECIMAL(24,8) - (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.nasdaq)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS nasdaq_pct,
       (CASE WHEN isinf(((CASE WHEN (o.sox) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.sox)) THEN NULL ELSE ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.sox) END) ELSE (((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (o.sox) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.sox)) THEN NULL ELSE ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.sox) END) ELSE (((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (o.sox) = 0 THEN (CASE WHEN ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.sox)) THEN NULL ELSE ((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (o.sox) END) ELSE (((CASE WHEN isinf((n.sox)::DOUBLE) OR isinf((o.sox)::DOUBLE) THEN (n.sox)::DOUBLE - (o.sox) ELSE ((n.sox)::DOUBLE::DECIMAL(24,8) - (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (o.sox)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS sox_pct
FROM days d LEFT JOIN nd n ON n.as_of = d.as_of LEFT JOIN od o ON o.as_of = d.as_of),
loc AS (WITH keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM (
    SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start,
           CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
           CASE WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上市%' THEN '初上市' WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上櫃%' THEN '初上櫃' ELSE CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END END AS issue_type
    FROM auctions)
  WHERE cancelled IS DISTINCT FROM 'Y' AND (issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%')
), days AS (SELECT DISTINCT as_of FROM keys),
loc AS (SELECT ticker, date, coalesce(adj_close, close) AS price, volume FROM index_bars WHERE ticker IN ('TAIEX', 'TPEx')),
win AS (SELECT d.as_of, l.*, row_number() OVER (PARTITION BY d.as_of, l.ticker ORDER BY l.date DESC) AS pos
        FROM days d JOIN loc l ON l.date >= d.as_of - 40 AND l.date < d.as_of),
top AS (SELECT *, max(pos) OVER (PARTITION BY as_of, ticker) AS mx FROM win WHERE pos <= 10),
st AS (SELECT as_of,
              max(price) FILTER (WHERE ticker = 'TAIEX' AND pos = 1) AS main_new,
              max(price) FILTER (WHERE ticker = 'TAIEX' AND pos = mx) AS main_old,
              avg(volume::DECIMAL(24,8)) FILTER (WHERE ticker = 'TAIEX') AS main_vol,
              max(price) FILTER (WHERE ticker = 'TPEx' AND pos = 1) AS otc_new,
              max(price) FILTER (WHERE ticker = 'TPEx' AND pos = mx) AS otc_old,
              avg(volume::DECIMAL(24,8)) FILTER (WHERE ticker = 'TPEx') AS otc_vol
       FROM top GROUP BY as_of)
SELECT d.as_of, (CASE WHEN isinf(((CASE WHEN (main_old) = 0 THEN (CASE WHEN ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (main_old)) THEN NULL ELSE ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (main_old) END) ELSE (((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (main_old) = 0 THEN (CASE WHEN ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (main_old)) THEN NULL ELSE ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (main_old) END) ELSE (((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (main_old) = 0 THEN (CASE WHEN ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (main_old)) THEN NULL ELSE ((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (main_old) END) ELSE (((CASE WHEN isinf((main_new)::DOUBLE) OR isinf((main_old)::DOUBLE) THEN (main_new)::DOUBLE - (main_old) ELSE ((main_new)::DOUBLE::DECIMAL(24,8) - (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (main_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS main_pct, (CASE WHEN isinf((main_vol)::DOUBLE) THEN (main_vol)::DOUBLE ELSE round_even(((main_vol)::DOUBLE)::DECIMAL(38,15), 0)::DOUBLE END) AS main_volume, (CASE WHEN isinf(((CASE WHEN (otc_old) = 0 THEN (CASE WHEN ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (otc_old)) THEN NULL ELSE ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (otc_old) END) ELSE (((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (otc_old) = 0 THEN (CASE WHEN ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (otc_old)) THEN NULL ELSE ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (otc_old) END) ELSE (((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (otc_old) = 0 THEN (CASE WHEN ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (otc_old)) THEN NULL ELSE ((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE / (otc_old) END) ELSE (((CASE WHEN isinf((otc_new)::DOUBLE) OR isinf((otc_old)::DOUBLE) THEN (otc_new)::DOUBLE - (otc_old) ELSE ((otc_new)::DOUBLE::DECIMAL(24,8) - (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END) * 100)::DOUBLE::DECIMAL(24,8) / (otc_old)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS otc_pct, (CASE WHEN isinf((otc_vol)::DOUBLE) THEN (otc_vol)::DOUBLE ELSE round_even(((otc_vol)::DOUBLE)::DECIMAL(38,15), 0)::DOUBLE END) AS otc_volume
FROM days d LEFT JOIN st s ON s.as_of = d.as_of)
SELECT k.code, k.bid_start, foreign_net, trust_net, dealer_net, margin_lots_chg, short_lots_chg, margin_amount_chg, dji_pct, spx_pct, nasdaq_pct, sox_pct, main_pct, main_volume, otc_pct, otc_volume
FROM keys k LEFT JOIN inst USING (as_of) LEFT JOIN marg USING (as_of) LEFT JOIN us USING (as_of) LEFT JOIN loc USING (as_of)
