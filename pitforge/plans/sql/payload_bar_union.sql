-- Bars of the table and of price payloads, unioned by name.
WITH p AS (SELECT payload_id, code, fetched_at,
                  try(from_json(body, '{"stat":"VARCHAR","tables":[{"fields":["VARCHAR"],"data":[["VARCHAR"]]}]}')) AS j
           FROM feed_payloads WHERE source = 'price'),
t AS (SELECT payload_id, code, fetched_at, j.tables[1].data AS data FROM p WHERE j IS NOT NULL AND len(j.tables) >= 1),
r AS (SELECT payload_id, code, fetched_at, unnest(data) AS rec, generate_subscripts(data, 1) AS record_no
      FROM t WHERE data IS NOT NULL),
price AS (SELECT payload_id, record_no::INT AS record_no, code, (CASE WHEN regexp_matches(regexp_replace(rec[1], '^[\s　]+|[\s　]+$', '', 'g'), '^\d{1,3}/\d{1,2}/\d{1,2}(\s.*)?$') THEN try_strptime((CAST(regexp_extract(regexp_replace(rec[1], '^[\s　]+|[\s　]+$', '', 'g'), '^(\d{1,3})/', 1) AS INT) + 1911)::VARCHAR || '/' || regexp_extract(regexp_replace(rec[1], '^[\s　]+|[\s　]+$', '', 'g'), '^\d{1,3}/(\d{1,2}/\d{1,2})', 1), '%Y/%m/%d')::DATE END) AS date, trunc(coalesce(TRY_CAST(nullif(regexp_replace(rec[2], '[,\s　]', '', 'g'), '') AS DOUBLE), 0))::BIGINT AS shares, coalesce(TRY_CAST(nullif(regexp_replace(rec[3], '[,\s　]', '', 'g'), '') AS DOUBLE), 0)::DOUBLE AS amount, coalesce(TRY_CAST(nullif(regexp_replace(rec[4], '[,\s　]', '', 'g'), '') AS DOUBLE), 0)::DOUBLE AS high, coalesce(TRY_CAST(nullif(regexp_replace(rec[5], '[,\s　]', '', 'g'), '') AS DOUBLE), 0)::DOUBLE AS low, coalesce(TRY_CAST(nullif(regexp_replace(rec[6], '[,\s　]', '', 'g'), '') AS DOUBLE), 0)::DOUBLE AS avg_price, trunc(coalesce(TRY_CAST(nullif(regexp_replace(rec[7], '[,\s　]', '', 'g'), '') AS DOUBLE), 0))::BIGINT AS trades, fetched_at FROM r)
SELECT 'table' AS source, code, date, shares, amount, high, low, avg_price, trades, fetched_at, NULL::BIGINT AS payload_id
FROM daily_bars
UNION ALL
SELECT 'payload', code, date, shares, amount, high, low, avg_price, trades, fetched_at, payload_id FROM price
