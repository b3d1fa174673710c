-- Ten-session percent change and mean volume of the main and OTC board indices.
WITH keys AS (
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
FROM days d LEFT JOIN st s ON s.as_of = d.as_of
