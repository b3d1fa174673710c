-- Revenue, year-ago revenue and YoY from the hasBorder table of landed revenue pages.
WITH pg AS (SELECT page_id, code, year, period,
                   CASE WHEN NOT contains(html, '查詢過量') THEN regexp_extract(html, '(?is)<table[^>]*class\s*=\s*[''"]?hasBorder[''"]?[^>]*>(.*?)</table>', 1) END AS tbl
            FROM html_pages WHERE kind = 'revenue'),
t AS (SELECT *, list_transform(regexp_extract_all(tbl, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1), lambda r: list_transform(regexp_extract_all(r, '(?is)<t[hd](?:\s[^>]*)?/>|<t[hd](?:\s[^>]*)?>(.*?)</t[hd]>', 1), lambda c: regexp_replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&amp;', '&'), '^[\s　]+|[\s　]+$', '', 'g'))) AS rws FROM pg),
s AS (SELECT *, coalesce(starts_with(rws[2][1], '新台幣'), false) AS shifted FROM t),
v AS (SELECT page_id, code, year, period, TRY_CAST(nullif(regexp_replace(CASE WHEN shifted THEN rws[3][2] ELSE rws[2][2] END, '[,\s　]', '', 'g'), '') AS DOUBLE) AS revenue, TRY_CAST(nullif(regexp_replace(CASE WHEN shifted THEN rws[4][2] ELSE rws[3][2] END, '[,\s　]', '', 'g'), '') AS DOUBLE) AS year_ago_revenue, TRY_CAST(nullif(regexp_replace(CASE WHEN shifted THEN rws[6][2] ELSE rws[5][2] END, '[,\s　]', '', 'g'), '') AS DOUBLE) AS pct FROM s)
SELECT page_id, code, year::INT AS year, period::INT AS month, revenue, year_ago_revenue,
       CASE WHEN pct IS NULL THEN NULL ELSE round_even(((pct::DECIMAL(24,8) / 100::DECIMAL(24,8))::DOUBLE)::DECIMAL(38,15), 3)::DOUBLE END AS yoy
FROM v
