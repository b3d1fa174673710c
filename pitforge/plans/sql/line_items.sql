-- Seven line items, current and prior, per statement via the prioritised synonym table.
WITH cells AS (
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
   HAVING max(cv * multiplier) FILTER (WHERE item = 'revenue') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'revenue') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'net_income') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'net_income') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'eps') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'eps') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'equity') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'equity') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'shares') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'shares') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'liabilities') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'liabilities') IS NOT NULL OR max(cv * multiplier) FILTER (WHERE item = 'assets') IS NOT NULL OR max(pv * multiplier) FILTER (WHERE item = 'assets') IS NOT NULL)
SELECT * FROM items
