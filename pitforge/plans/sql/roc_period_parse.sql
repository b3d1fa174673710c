-- Filing periods converted from ROC text to Gregorian year and quarter.
SELECT code, index_year, row_no, period, scope,
       CASE WHEN regexp_matches(p, '^\d+年第[一二三四]季$') THEN CAST(regexp_extract(p, '^(\d+)年', 1) AS INT) + 1911 END AS year,
       CASE regexp_extract(p, '^\d+年第([一二三四])季$', 1) WHEN '一' THEN 1 WHEN '二' THEN 2 WHEN '三' THEN 3 WHEN '四' THEN 4 END AS quarter,
       uploaded
FROM (SELECT *, regexp_replace(period, '[\s　]', '', 'g') AS p FROM filings)
