-- Per code, the fundamentals of its latest auction.
WITH fin AS (WITH keys AS (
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
lf AS (SELECT code, bid_start, index_year, row_no, period, scope, uploaded FROM cand WHERE rn = 1),
cells AS (
  SELECT code, CASE WHEN regexp_matches(p, '^\d+年第[一二三四]季$') THEN CAST(regexp_extract(p, '^(\d+)年', 1) AS INT) + 1911 END AS year, CASE regexp_extract(p, '^\d+年第([一二三四])季$', 1) WHEN '一' THEN 1 WHEN '二' THEN 2 WHEN '三' THEN 3 WHEN '四' THEN 4 END AS quarter, trim(scope) AS scope, row_no,
         trim(regexp_replace(replace(label, '　', ' '), '\s+', ' ', 'g')) AS label,
         (CASE WHEN regexp_replace(regexp_replace(current, '^[\s　]+|[\s　]+$', '', 'g'), '[^0-9.\-\\]', '', 'g') = '' THEN NULL ELSE TRY_CAST(regexp_replace(regexp_replace(current, '^[\s　]+|[\s　]+$', '', 'g'), '[^0-9.\-\\]', '', 'g') AS DOUBLE) * (CASE WHEN regexp_matches(regexp_replace(current, '^[\s　]+|[\s　]+$', '', 'g'), '^\(.*\)$') THEN -1 ELSE 1 END) END) AS cv, (CASE WHEN regexp_replace(regexp_replace(prior, '^[\s　]+|[\s　]+$', '', 'g'), '[^0-9.\-\\]', '', 'g') = '' THEN NULL ELSE TRY_CAST(regexp_replace(regexp_replace(prior, '^[\s　]+|[\s　]+$', '', 'g'), '[^0-9.\-\\]', '', 'g') AS DOUBLE) * (CASE WHEN regexp_matches(regexp_replace(prior, '^[\s　]+|[\s　]+$', '', 'g'), '^\(.*\)$') THEN -1 ELSE 1 END) END) AS pv
  FROM (SELECT *, regexp_replace(period, '[\s　]', '', 'g') AS p FROM statement_cells)),
m AS (SELECT c.*, s.item, s.priority, s.multiplier FROM cells c JOIN (SELECT DISTINCT item, label, priority, multiplier FROM synonyms) s
      ON s.label = c.label WHERE c.year IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY code, year, quarter, scope, item ORDER BY priority, row_no) AS rn FROM m),
items AS (SELECT code, year, quarter, scope,
       max(cv * multiplier) FILTER (WHERE item = 'revenue') AS revenue, max(cv * multiplier) FILTER (WHERE item = 'net_income') AS net_income, max(cv * multiplier) FILTER (WHERE item = 'eps') AS eps, max(cv * multiplier) FILTER (WHERE item = 'equity') AS equity, max(cv * multiplier) FILTER (WHERE item = 'shares') AS shares, max(cv * multiplier) FILTER (WHERE item = 'liabilities') AS liabilities, max(cv * multiplier) FILTER (WHERE item = 'assets') AS assets,
       max(pv * multiplier) FILTER (WHERE item = 'revenue') AS prior_revenue, max(pv * multiplier) FILTER (WHERE item = 'net_income') AS prior_net_income, max(pv * multiplier) FILTER (WHERE item = 'eps') AS prior_eps, max(pv * multiplier) FILTER (WHERE item = 'equity') AS prior_equity, max(pv * multiplier) FILTER (WHERE item = 'shares') AS prior_shares, max(pv * multiplier) FILTER (WHERE item = 'liabilities') AS prior_liabilities, max(pv * multiplier) FILTER (WHERE item = 'assets') AS prior_assets
   FROM best WHERE rn = 1 GROUP BY 1, 2, 3, 4
   HAVING max(cv * multiplier) FILTER (WHERE item = 'revenue') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'revenue') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'net_income') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'net_income') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'eps') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'eps') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'equity') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'equity') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'shares') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'shares') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'liabilities') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'liabilities') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'assets') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'assets') IS NOT NULL),
lfp AS (SELECT code, bid_start, regexp_replace(period, '[\s　]', '', 'g') AS p, trim(scope) AS scope FROM lf),
joined AS (SELECT l.code, l.bid_start, i.* EXCLUDE (code, year, quarter, scope)
           FROM (SELECT code, bid_start, CASE WHEN regexp_matches(p, '^\d+年第[一二三四]季$') THEN CAST(regexp_extract(p, '^(\d+)年', 1) AS INT) + 1911 END AS year, CASE regexp_extract(p, '^\d+年第([一二三四])季$', 1) WHEN '一' THEN 1 WHEN '二' THEN 2 WHEN '三' THEN 3 WHEN '四' THEN 4 END AS quarter, scope FROM lfp) l
           JOIN items i ON i.code = l.code AND i.year = l.year AND i.quarter = l.quarter AND i.scope = l.scope),
r1 AS (SELECT *, (CASE WHEN isinf(((CASE WHEN (equity) = 0 THEN (CASE WHEN (net_income) > 0 THEN 'inf'::DOUBLE WHEN (net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((net_income)::DOUBLE) OR isinf((equity)::DOUBLE) THEN (CASE WHEN isnan((net_income)::DOUBLE / (equity)) THEN NULL ELSE (net_income)::DOUBLE / (equity) END) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) / (equity)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (equity) = 0 THEN (CASE WHEN (net_income) > 0 THEN 'inf'::DOUBLE WHEN (net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((net_income)::DOUBLE) OR isinf((equity)::DOUBLE) THEN (CASE WHEN isnan((net_income)::DOUBLE / (equity)) THEN NULL ELSE (net_income)::DOUBLE / (equity) END) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) / (equity)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (equity) = 0 THEN (CASE WHEN (net_income) > 0 THEN 'inf'::DOUBLE WHEN (net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((net_income)::DOUBLE) OR isinf((equity)::DOUBLE) THEN (CASE WHEN isnan((net_income)::DOUBLE / (equity)) THEN NULL ELSE (net_income)::DOUBLE / (equity) END) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) / (equity)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS roe, (CASE WHEN isinf(((CASE WHEN (assets) = 0 THEN (CASE WHEN (net_income) > 0 THEN 'inf'::DOUBLE WHEN (net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((net_income)::DOUBLE) OR isinf((assets)::DOUBLE) THEN (CASE WHEN isnan((net_income)::DOUBLE / (assets)) THEN NULL ELSE (net_income)::DOUBLE / (assets) END) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) / (assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (assets) = 0 THEN (CASE WHEN (net_income) > 0 THEN 'inf'::DOUBLE WHEN (net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((net_income)::DOUBLE) OR isinf((assets)::DOUBLE) THEN (CASE WHEN isnan((net_income)::DOUBLE / (assets)) THEN NULL ELSE (net_income)::DOUBLE / (assets) END) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) / (assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (assets) = 0 THEN (CASE WHEN (net_income) > 0 THEN 'inf'::DOUBLE WHEN (net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((net_income)::DOUBLE) OR isinf((assets)::DOUBLE) THEN (CASE WHEN isnan((net_income)::DOUBLE / (assets)) THEN NULL ELSE (net_income)::DOUBLE / (assets) END) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) / (assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS roa, (CASE WHEN isinf(((CASE WHEN (shares) = 0 THEN (CASE WHEN (equity * 1000) > 0 THEN 'inf'::DOUBLE WHEN (equity * 1000) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((equity * 1000)::DOUBLE) OR isinf((shares)::DOUBLE) THEN (CASE WHEN isnan((equity * 1000)::DOUBLE / (shares)) THEN NULL ELSE (equity * 1000)::DOUBLE / (shares) END) ELSE ((equity * 1000)::DOUBLE::DECIMAL(24,8) / (shares)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (shares) = 0 THEN (CASE WHEN (equity * 1000) > 0 THEN 'inf'::DOUBLE WHEN (equity * 1000) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((equity * 1000)::DOUBLE) OR isinf((shares)::DOUBLE) THEN (CASE WHEN isnan((equity * 1000)::DOUBLE / (shares)) THEN NULL ELSE (equity * 1000)::DOUBLE / (shares) END) ELSE ((equity * 1000)::DOUBLE::DECIMAL(24,8) / (shares)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (shares) = 0 THEN (CASE WHEN (equity * 1000) > 0 THEN 'inf'::DOUBLE WHEN (equity * 1000) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((equity * 1000)::DOUBLE) OR isinf((shares)::DOUBLE) THEN (CASE WHEN isnan((equity * 1000)::DOUBLE / (shares)) THEN NULL ELSE (equity * 1000)::DOUBLE / (shares) END) ELSE ((equity * 1000)::DOUBLE::DECIMAL(24,8) / (shares)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS bvps, (CASE WHEN isinf(((CASE WHEN (assets) = 0 THEN (CASE WHEN (liabilities) > 0 THEN 'inf'::DOUBLE WHEN (liabilities) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((liabilities)::DOUBLE) OR isinf((assets)::DOUBLE) THEN (CASE WHEN isnan((liabilities)::DOUBLE / (assets)) THEN NULL ELSE (liabilities)::DOUBLE / (assets) END) ELSE ((liabilities)::DOUBLE::DECIMAL(24,8) / (assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (assets) = 0 THEN (CASE WHEN (liabilities) > 0 THEN 'inf'::DOUBLE WHEN (liabilities) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((liabilities)::DOUBLE) OR isinf((assets)::DOUBLE) THEN (CASE WHEN isnan((liabilities)::DOUBLE / (assets)) THEN NULL ELSE (liabilities)::DOUBLE / (assets) END) ELSE ((liabilities)::DOUBLE::DECIMAL(24,8) / (assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (assets) = 0 THEN (CASE WHEN (liabilities) > 0 THEN 'inf'::DOUBLE WHEN (liabilities) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((liabilities)::DOUBLE) OR isinf((assets)::DOUBLE) THEN (CASE WHEN isnan((liabilities)::DOUBLE / (assets)) THEN NULL ELSE (liabilities)::DOUBLE / (assets) END) ELSE ((liabilities)::DOUBLE::DECIMAL(24,8) / (assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS debt_ratio, (CASE WHEN isinf(((CASE WHEN (prior_equity) = 0 THEN (CASE WHEN (prior_net_income) > 0 THEN 'inf'::DOUBLE WHEN (prior_net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_net_income)::DOUBLE) OR isinf((prior_equity)::DOUBLE) THEN (CASE WHEN isnan((prior_net_income)::DOUBLE / (prior_equity)) THEN NULL ELSE (prior_net_income)::DOUBLE / (prior_equity) END) ELSE ((prior_net_income)::DOUBLE::DECIMAL(24,8) / (prior_equity)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (prior_equity) = 0 THEN (CASE WHEN (prior_net_income) > 0 THEN 'inf'::DOUBLE WHEN (prior_net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_net_income)::DOUBLE) OR isinf((prior_equity)::DOUBLE) THEN (CASE WHEN isnan((prior_net_income)::DOUBLE / (prior_equity)) THEN NULL ELSE (prior_net_income)::DOUBLE / (prior_equity) END) ELSE ((prior_net_income)::DOUBLE::DECIMAL(24,8) / (prior_equity)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (prior_equity) = 0 THEN (CASE WHEN (prior_net_income) > 0 THEN 'inf'::DOUBLE WHEN (prior_net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_net_income)::DOUBLE) OR isinf((prior_equity)::DOUBLE) THEN (CASE WHEN isnan((prior_net_income)::DOUBLE / (prior_equity)) THEN NULL ELSE (prior_net_income)::DOUBLE / (prior_equity) END) ELSE ((prior_net_income)::DOUBLE::DECIMAL(24,8) / (prior_equity)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS prior_roe, (CASE WHEN isinf(((CASE WHEN (prior_assets) = 0 THEN (CASE WHEN (prior_net_income) > 0 THEN 'inf'::DOUBLE WHEN (prior_net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_net_income)::DOUBLE) OR isinf((prior_assets)::DOUBLE) THEN (CASE WHEN isnan((prior_net_income)::DOUBLE / (prior_assets)) THEN NULL ELSE (prior_net_income)::DOUBLE / (prior_assets) END) ELSE ((prior_net_income)::DOUBLE::DECIMAL(24,8) / (prior_assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (prior_assets) = 0 THEN (CASE WHEN (prior_net_income) > 0 THEN 'inf'::DOUBLE WHEN (prior_net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_net_income)::DOUBLE) OR isinf((prior_assets)::DOUBLE) THEN (CASE WHEN isnan((prior_net_income)::DOUBLE / (prior_assets)) THEN NULL ELSE (prior_net_income)::DOUBLE / (prior_assets) END) ELSE ((prior_net_income)::DOUBLE::DECIMAL(24,8) / (prior_assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (prior_assets) = 0 THEN (CASE WHEN (prior_net_income) > 0 THEN 'inf'::DOUBLE WHEN (prior_net_income) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_net_income)::DOUBLE) OR isinf((prior_assets)::DOUBLE) THEN (CASE WHEN isnan((prior_net_income)::DOUBLE / (prior_assets)) THEN NULL ELSE (prior_net_income)::DOUBLE / (prior_assets) END) ELSE ((prior_net_income)::DOUBLE::DECIMAL(24,8) / (prior_assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS prior_roa, (CASE WHEN isinf(((CASE WHEN (prior_shares) = 0 THEN (CASE WHEN (prior_equity * 1000) > 0 THEN 'inf'::DOUBLE WHEN (prior_equity * 1000) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_equity * 1000)::DOUBLE) OR isinf((prior_shares)::DOUBLE) THEN (CASE WHEN isnan((prior_equity * 1000)::DOUBLE / (prior_shares)) THEN NULL ELSE (prior_equity * 1000)::DOUBLE / (prior_shares) END) ELSE ((prior_equity * 1000)::DOUBLE::DECIMAL(24,8) / (prior_shares)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (prior_shares) = 0 THEN (CASE WHEN (prior_equity * 1000) > 0 THEN 'inf'::DOUBLE WHEN (prior_equity * 1000) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_equity * 1000)::DOUBLE) OR isinf((prior_shares)::DOUBLE) THEN (CASE WHEN isnan((prior_equity * 1000)::DOUBLE / (prior_shares)) THEN NULL ELSE (prior_equity * 1000)::DOUBLE / (prior_shares) END) ELSE ((prior_equity * 1000)::DOUBLE::DECIMAL(24,8) / (prior_shares)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (prior_shares) = 0 THEN (CASE WHEN (prior_equity * 1000) > 0 THEN 'inf'::DOUBLE WHEN (prior_equity * 1000) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_equity * 1000)::DOUBLE) OR isinf((prior_shares)::DOUBLE) THEN (CASE WHEN isnan((prior_equity * 1000)::DOUBLE / (prior_shares)) THEN NULL ELSE (prior_equity * 1000)::DOUBLE / (prior_shares) END) ELSE ((prior_equity * 1000)::DOUBLE::DECIMAL(24,8) / (prior_shares)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS prior_bvps, (CASE WHEN isinf(((CASE WHEN (prior_assets) = 0 THEN (CASE WHEN (prior_liabilities) > 0 THEN 'inf'::DOUBLE WHEN (prior_liabilities) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_liabilities)::DOUBLE) OR isinf((prior_assets)::DOUBLE) THEN (CASE WHEN isnan((prior_liabilities)::DOUBLE / (prior_assets)) THEN NULL ELSE (prior_liabilities)::DOUBLE / (prior_assets) END) ELSE ((prior_liabilities)::DOUBLE::DECIMAL(24,8) / (prior_assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (prior_assets) = 0 THEN (CASE WHEN (prior_liabilities) > 0 THEN 'inf'::DOUBLE WHEN (prior_liabilities) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_liabilities)::DOUBLE) OR isinf((prior_assets)::DOUBLE) THEN (CASE WHEN isnan((prior_liabilities)::DOUBLE / (prior_assets)) THEN NULL ELSE (prior_liabilities)::DOUBLE / (prior_assets) END) ELSE ((prior_liabilities)::DOUBLE::DECIMAL(24,8) / (prior_assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (prior_assets) = 0 THEN (CASE WHEN (prior_liabilities) > 0 THEN 'inf'::DOUBLE WHEN (prior_liabilities) < 0 THEN '-inf'::DOUBLE END) WHEN isinf((prior_liabilities)::DOUBLE) OR isinf((prior_assets)::DOUBLE) THEN (CASE WHEN isnan((prior_liabilities)::DOUBLE / (prior_assets)) THEN NULL ELSE (prior_liabilities)::DOUBLE / (prior_assets) END) ELSE ((prior_liabilities)::DOUBLE::DECIMAL(24,8) / (prior_assets)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) AS prior_debt_ratio FROM joined),
r2 AS (SELECT *, (CASE WHEN prior_roe IS NULL OR prior_roe = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_roe)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roe))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe))) THEN NULL ELSE ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe)) END) ELSE (((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roe))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_roe)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roe))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe))) THEN NULL ELSE ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe)) END) ELSE (((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roe))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_roe)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roe))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe))) THEN NULL ELSE ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe)) END) ELSE (((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roe))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_roe)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roe))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe))) THEN NULL ELSE ((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roe)) END) ELSE (((CASE WHEN isinf((roe)::DOUBLE) OR isinf((prior_roe)::DOUBLE) THEN (roe)::DOUBLE - (prior_roe) ELSE ((roe)::DOUBLE::DECIMAL(24,8) - (prior_roe)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roe))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS roe_growth, (CASE WHEN prior_roa IS NULL OR prior_roa = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_roa)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roa))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa))) THEN NULL ELSE ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa)) END) ELSE (((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roa))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_roa)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roa))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa))) THEN NULL ELSE ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa)) END) ELSE (((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roa))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_roa)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roa))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa))) THEN NULL ELSE ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa)) END) ELSE (((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roa))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_roa)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_roa))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa))) THEN NULL ELSE ((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_roa)) END) ELSE (((CASE WHEN isinf((roa)::DOUBLE) OR isinf((prior_roa)::DOUBLE) THEN (roa)::DOUBLE - (prior_roa) ELSE ((roa)::DOUBLE::DECIMAL(24,8) - (prior_roa)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_roa))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS roa_growth,
              (CASE WHEN prior_bvps IS NULL OR prior_bvps = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_bvps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_bvps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps))) THEN NULL ELSE ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps)) END) ELSE (((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_bvps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_bvps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_bvps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps))) THEN NULL ELSE ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps)) END) ELSE (((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_bvps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_bvps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_bvps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps))) THEN NULL ELSE ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps)) END) ELSE (((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_bvps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_bvps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_bvps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps))) THEN NULL ELSE ((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_bvps)) END) ELSE (((CASE WHEN isinf((bvps)::DOUBLE) OR isinf((prior_bvps)::DOUBLE) THEN (bvps)::DOUBLE - (prior_bvps) ELSE ((bvps)::DOUBLE::DECIMAL(24,8) - (prior_bvps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_bvps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS bvps_growth, (CASE WHEN prior_debt_ratio IS NULL OR prior_debt_ratio = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_debt_ratio)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_debt_ratio))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio))) THEN NULL ELSE ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio)) END) ELSE (((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_debt_ratio))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_debt_ratio)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_debt_ratio))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio))) THEN NULL ELSE ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio)) END) ELSE (((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_debt_ratio))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_debt_ratio)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_debt_ratio))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio))) THEN NULL ELSE ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio)) END) ELSE (((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_debt_ratio))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_debt_ratio)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_debt_ratio))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio))) THEN NULL ELSE ((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_debt_ratio)) END) ELSE (((CASE WHEN isinf((debt_ratio)::DOUBLE) OR isinf((prior_debt_ratio)::DOUBLE) THEN (debt_ratio)::DOUBLE - (prior_debt_ratio) ELSE ((debt_ratio)::DOUBLE::DECIMAL(24,8) - (prior_debt_ratio)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_debt_ratio))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS debt_ratio_growth,
              (CASE WHEN prior_revenue IS NULL OR prior_revenue = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_revenue)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_revenue))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue))) THEN NULL ELSE ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue)) END) ELSE (((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_revenue))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_revenue)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_revenue))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue))) THEN NULL ELSE ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue)) END) ELSE (((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_revenue))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_revenue)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_revenue))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue))) THEN NULL ELSE ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue)) END) ELSE (((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_revenue))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_revenue)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_revenue))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue))) THEN NULL ELSE ((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_revenue)) END) ELSE (((CASE WHEN isinf((revenue)::DOUBLE) OR isinf((prior_revenue)::DOUBLE) THEN (revenue)::DOUBLE - (prior_revenue) ELSE ((revenue)::DOUBLE::DECIMAL(24,8) - (prior_revenue)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_revenue))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS revenue_growth, (CASE WHEN prior_net_income IS NULL OR prior_net_income = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_net_income)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_net_income))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income))) THEN NULL ELSE ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income)) END) ELSE (((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_net_income))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_net_income)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_net_income))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income))) THEN NULL ELSE ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income)) END) ELSE (((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_net_income))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_net_income)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_net_income))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income))) THEN NULL ELSE ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income)) END) ELSE (((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_net_income))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_net_income)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_net_income))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income))) THEN NULL ELSE ((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_net_income)) END) ELSE (((CASE WHEN isinf((net_income)::DOUBLE) OR isinf((prior_net_income)::DOUBLE) THEN (net_income)::DOUBLE - (prior_net_income) ELSE ((net_income)::DOUBLE::DECIMAL(24,8) - (prior_net_income)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_net_income))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS net_income_growth,
              (CASE WHEN prior_eps IS NULL OR prior_eps = 0 THEN 0.0 ELSE (CASE WHEN isnan(((CASE WHEN (abs(prior_eps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_eps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps))) THEN NULL ELSE ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps)) END) ELSE (((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_eps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN NULL ELSE (CASE WHEN isinf(((CASE WHEN (abs(prior_eps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_eps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps))) THEN NULL ELSE ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps)) END) ELSE (((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_eps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) THEN ((CASE WHEN (abs(prior_eps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_eps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps))) THEN NULL ELSE ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps)) END) ELSE (((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_eps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE ELSE round_even((((CASE WHEN (abs(prior_eps)) = 0 THEN (CASE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) > 0 THEN 'inf'::DOUBLE WHEN ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END)) < 0 THEN '-inf'::DOUBLE END) WHEN isinf(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE) OR isinf((abs(prior_eps))::DOUBLE) THEN (CASE WHEN isnan(((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps))) THEN NULL ELSE ((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE / (abs(prior_eps)) END) ELSE (((CASE WHEN isinf((eps)::DOUBLE) OR isinf((prior_eps)::DOUBLE) THEN (eps)::DOUBLE - (prior_eps) ELSE ((eps)::DOUBLE::DECIMAL(24,8) - (prior_eps)::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE::DECIMAL(24,8) / (abs(prior_eps))::DOUBLE::DECIMAL(24,8))::DOUBLE END))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END) END) END) AS eps_growth FROM r1)
SELECT k.code, k.bid_start, r2.revenue, r2.net_income, r2.eps, r2.equity, r2.shares, r2.liabilities, r2.assets, r2.prior_revenue, r2.prior_net_income, r2.prior_eps, r2.prior_equity, r2.prior_shares, r2.prior_liabilities, r2.prior_assets, r2.roe, r2.prior_roe, r2.roe_growth, r2.roa, r2.prior_roa, r2.roa_growth, r2.bvps, r2.prior_bvps, r2.bvps_growth, r2.debt_ratio, r2.prior_debt_ratio, r2.debt_ratio_growth, r2.revenue_growth, r2.net_income_growth, r2.eps_growth
FROM keys k LEFT JOIN r2 ON r2.code = k.code AND r2.bid_start = k.bid_start)
SELECT code, bid_start, eps, eps_growth, revenue_growth, roe, bvps, debt_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY bid_start DESC) AS rn FROM fin)
WHERE rn = 1
