-- Consolidated (else standalone) filing rows of landed filing-index pages.
WITH pg AS (SELECT page_id, code, year, list_transform(regexp_extract_all(html, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1), lambda r: list_transform(regexp_extract_all(r, '(?is)<t[hd](?:\s[^>]*)?/>|<t[hd](?:\s[^>]*)?>(.*?)</t[hd]>', 1), lambda c: regexp_replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&amp;', '&'), '^[\s　]+|[\s　]+$', '', 'g'))) AS rws FROM html_pages
            WHERE kind = 'filing_index' AND NOT contains(html, '查詢過量')),
r AS (SELECT page_id, code, year, unnest(rws) AS cells, generate_subscripts(rws, 1) AS rn FROM pg),
q AS (SELECT *, CASE WHEN list_bool_or(list_transform(cells, lambda c: contains(c, 'IFRSs合併財報'))) THEN 'IFRSs合併財報'
                     WHEN list_bool_or(list_transform(cells, lambda c: contains(c, 'IFRSs個別財報'))) THEN 'IFRSs個別財報' END AS scope
      FROM r)
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY rn))::INT AS row_no, code, year::INT AS index_year,
       regexp_replace(cells[2], '^[\s　]+|[\s　]+$', '', 'g') AS period, scope, (CASE WHEN regexp_matches(regexp_replace(cells[10], '^[\s　]+|[\s　]+$', '', 'g'), '^\d{1,3}/\d{1,2}/\d{1,2}(\s.*)?$') THEN try_strptime((CAST(regexp_extract(regexp_replace(cells[10], '^[\s　]+|[\s　]+$', '', 'g'), '^(\d{1,3})/', 1) AS INT) + 1911)::VARCHAR || '/' || regexp_extract(regexp_replace(cells[10], '^[\s　]+|[\s　]+$', '', 'g'), '^\d{1,3}/(\d{1,2}/\d{1,2})', 1), '%Y/%m/%d')::DATE END) AS uploaded
FROM q WHERE scope IS NOT NULL
