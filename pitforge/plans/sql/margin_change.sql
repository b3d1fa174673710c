-- Mean daily margin balance change over the ten dates before each as_of.
WITH keys AS (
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
GROUP BY d.as_of
