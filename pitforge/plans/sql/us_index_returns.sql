-- Percent change of four US indices over the ten shared dates before each as_of.
WITH keys AS (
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
FROM days d LEFT JOIN nd n ON n.as_of = d.as_of LEFT JOIN od o ON o.as_of = d.as_of
