-- Labelled amounts of financial-statement pages: table rows of at least two cells, without header rows.
WITH lines AS (
  SELECT page_id, code, year, quarter, report, unnest(regexp_extract_all(html, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1)) AS line,
         generate_subscripts(regexp_extract_all(html, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1), 1) AS row_no
  FROM statement_pages WHERE html NOT LIKE '%查詢過量%'
), cut AS (
  SELECT *, list_transform(regexp_extract_all(line, '(?is)<td(?:\s[^>]*)?>(.*?)</td>', 1),
                           lambda c: regexp_replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '^[\s　]+|[\s　]+$', '', 'g')) AS cells
  FROM lines WHERE line NOT LIKE '%<th>%'
)
SELECT page_id, row_no::INT AS row_no, code,
       (year - 1911) || '年第' || substr('一二三四', quarter, 1) || '季' AS period,
       CASE report WHEN 'C' THEN 'IFRSs合併財報' WHEN 'A' THEN 'IFRSs個別財報' END AS scope,
       regexp_replace(cells[1], '[\s　]+', ' ', 'g') AS label, cells[2] AS current, cells[3] AS prior,
       CASE WHEN cells[2] LIKE '(%)' THEN -1 ELSE 1 END * try_cast(nullif(regexp_replace(cells[2], '[^0-9.\-]', '', 'g'), '') AS DOUBLE) AS current_value,
       CASE WHEN cells[3] LIKE '(%)' THEN -1 ELSE 1 END * try_cast(nullif(regexp_replace(cells[3], '[^0-9.\-]', '', 'g'), '') AS DOUBLE) AS prior_value
FROM cut WHERE len(cells) > 1 AND cells[1] <> ''
