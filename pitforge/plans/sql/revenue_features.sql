-- Six revenue features over the five newest publishable months per auction.
WITH keys AS (
  SELECT DISTINCT code, bid_start, least(DATE '2027-01-01', bid_start) AS as_of FROM (
    SELECT regexp_replace(code, '^[\s　]+|[\s　]+$', '', 'g') AS code, bid_start,
           CASE WHEN cancelled IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(cancelled, '^[\s　]+|[\s　]+$', '', 'g') END AS cancelled,
           CASE WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上市%' THEN '初上市' WHEN CASE WHEN market IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(market, '^[\s　]+|[\s　]+$', '', 'g') END LIKE '%初上櫃%' THEN '初上櫃' ELSE CASE WHEN issue_type IN ('nan','none','n/a','<na>','nat','null','NaN','None','N/A','NULL','-',' ','') THEN NULL ELSE regexp_replace(issue_type, '^[\s　]+|[\s　]+$', '', 'g') END END AS issue_type
    FROM auctions)
  WHERE cancelled IS DISTINCT FROM 'Y' AND (issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%')
), days AS (SELECT DISTINCT as_of FROM keys),
mc AS (SELECT code, month, revenue, yoy FROM (
         SELECT *, row_number() OVER (PARTITION BY code, month ORDER BY reported DESC NULLS LAST, revenue DESC NULLS LAST, yoy DESC NULLS LAST) AS rn FROM monthly_revenue)
       WHERE rn = 1 AND revenue IS NOT NULL),
months AS (SELECT k.code, k.bid_start, i + 1 AS pos,
                  date_trunc('month', k.as_of)::DATE + to_months((CASE WHEN day(k.as_of) <= 10 THEN -2 ELSE -1 END) - (4 - i)) AS month
           FROM keys k, range(5) t(i)),
win AS (SELECT m.code, m.bid_start, m.pos, c.revenue, c.yoy FROM months m JOIN mc c ON c.code = m.code AND c.month = m.month),
full5 AS (SELECT * FROM win WHERE (code, bid_start) IN (SELECT code, bid_start FROM win GROUP BY 1, 2 HAVING count(*) = 5)),
agg AS (SELECT code, bid_start,
               max(revenue) FILTER (WHERE pos = 1) AS v1, max(revenue) FILTER (WHERE pos = 2) AS v2, max(revenue) FILTER (WHERE pos = 3) AS v3, max(revenue) FILTER (WHERE pos = 4) AS v4, max(revenue) FILTER (WHERE pos = 5) AS v5,
               max(yoy) FILTER (WHERE pos = 5) AS yoy5, avg(revenue::DECIMAL(24,8))::DOUBLE AS mean,
               stddev_pop(revenue) AS std, corr(pos::DOUBLE, CASE WHEN revenue > 0 THEN ln(revenue) END) AS rr
        FROM full5 GROUP BY code, bid_start),
feat AS (SELECT code, bid_start, v5 AS rev_latest,
               (CASE WHEN isinf(((CASE WHEN (100) = 0 THEN (CASE WHEN (yoy5) > 0 THEN 'inf'::DOUBLE WHEN (yoy5) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((yoy5)::DOUBLE) OR isinf((100)::DOUBLE) THEN (CASE WHEN isnan((yoy5)::DOUBLE / (100)) THEN NULL ELSE (yoy5)::DOUBLE / (100) END) ELSE ((yoy5)::DOUBLE::DECIMAL(24,8) / (100)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (100) = 0 THEN (CASE WHEN (yoy5) > 0 THEN 'inf'::DOUBLE WHEN (yoy5) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((yoy5)::DOUBLE) OR isinf((100)::DOUBLE) THEN (CASE WHEN isnan((yoy5)::DOUBLE / (100)) THEN NULL ELSE (yoy5)::DOUBLE / (100) END) ELSE ((yoy5)::DOUBLE::DECIMAL(24,8) / (100)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (100) = 0 THEN (CASE WHEN (yoy5) > 0 THEN 'inf'::DOUBLE WHEN (yoy5) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((yoy5)::DOUBLE) OR isinf((100)::DOUBLE) THEN (CASE WHEN isnan((yoy5)::DOUBLE / (100)) THEN NULL ELSE (yoy5)::DOUBLE / (100) END) ELSE ((yoy5)::DOUBLE::DECIMAL(24,8) / (100)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS rev_yoy,
               (CASE WHEN isinf(((CASE WHEN (abs(v4)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(v4))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(v4))) THEN NULL ELSE ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(v4)) END) ELSE (((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(v4))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(v4)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(v4))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(v4))) THEN NULL ELSE ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(v4)) END) ELSE (((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(v4))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(v4)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(v4))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(v4))) THEN NULL ELSE ((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(v4)) END) ELSE (((CASE WHEN isinf((v5)::DOUBLE) OR isinf((v4)::DOUBLE) THEN (v5)::DOUBLE - (v4) ELSE ((v5)::DOUBLE::DECIMAL(24,8) - (v4)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(v4))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS rev_mom,
               CASE WHEN least(v1, v2, v3, v4, v5) <= 0 THEN 0.0 WHEN v1 = v2 AND v2 = v3 AND v3 = v4 AND v4 = v5 THEN NULL
                    ELSE (CASE WHEN isinf((rr * rr)::DOUBLE) THEN (rr * rr)::DOUBLE ELSE round_even(((rr * rr)::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END AS rev_trend_r2,
               CASE WHEN mean = 0 THEN 0.0 ELSE (CASE WHEN isinf((std / abs(mean))::DOUBLE) THEN (std / abs(mean))::DOUBLE ELSE round_even(((std / abs(mean))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END AS rev_cv,
               (CASE WHEN isinf((((v2 > v1)::INT + (v3 > v2)::INT + (v4 > v3)::INT + (v5 > v4)::INT) / 4.0)::DOUBLE) THEN (((v2 > v1)::INT + (v3 > v2)::INT + (v4 > v3)::INT + (v5 > v4)::INT) / 4.0)::DOUBLE ELSE round_even(((((v2 > v1)::INT + (v3 > v2)::INT + (v4 > v3)::INT + (v5 > v4)::INT) / 4.0)::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS rev_up_share
        FROM agg WHERE yoy5 IS NOT NULL)
SELECT k.code, k.bid_start, f.rev_latest, f.rev_yoy, f.rev_mom, f.rev_trend_r2, f.rev_cv, f.rev_up_share
FROM keys k LEFT JOIN feat f ON f.code = k.code AND f.bid_start = k.bid_start
