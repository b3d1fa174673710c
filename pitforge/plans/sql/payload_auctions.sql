-- Typed announcement rows from auction JSON payloads, bound by trimmed header name.
WITH p AS (SELECT payload_id, try(from_json(body, '{"stat":"VARCHAR","fields":["VARCHAR"],"data":[["VARCHAR"]]}')) AS j
           FROM feed_payloads WHERE source = 'auction'),
f AS (SELECT payload_id, list_transform(j.fields, lambda h: regexp_replace(h, '^[\s　]+|[\s　]+$', '', 'g')) AS fields, j.data AS data
      FROM p WHERE j IS NOT NULL AND j.data IS NOT NULL),
r AS (SELECT payload_id, fields, unnest(data) AS rec, generate_subscripts(data, 1) AS record_no FROM f)
SELECT payload_id, record_no::INT AS record_no, nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '證券代號'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '證券代號'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '') AS code, nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '證券名稱'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '證券名稱'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '') AS name, nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '發行市場'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '發行市場'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '') AS market, nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '發行性質'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '發行性質'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '') AS issue_type, nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '競拍方式'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '競拍方式'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '') AS auction_method, try_strptime(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '投標開始日'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '投標開始日'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '%Y/%m/%d')::DATE AS bid_start, try_strptime(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '投標結束日'), 0), coalesce(list_position(fields, '投標截止日'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '投標結束日'), 0), coalesce(list_position(fields, '投標截止日'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '%Y/%m/%d')::DATE AS bid_end, trunc(TRY_CAST(nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '競拍數量(張)'), 0), coalesce(list_position(fields, '競拍股數'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '競拍數量(張)'), 0), coalesce(list_position(fields, '競拍股數'), 0))] END), '[,\s　]', '', 'g'), '') AS DOUBLE))::BIGINT AS lots_offered, TRY_CAST(nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '最低投標價格(元)'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '最低投標價格(元)'), 0))] END), '[,\s　]', '', 'g'), '') AS DOUBLE) AS floor_price, trunc(TRY_CAST(nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '最低每標單位(張)'), 0), coalesce(list_position(fields, '最低每標單投標數量(張)'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '最低每標單位(張)'), 0), coalesce(list_position(fields, '最低每標單投標數量(張)'), 0))] END), '[,\s　]', '', 'g'), '') AS DOUBLE))::BIGINT AS min_lots, nullif(regexp_replace((CASE WHEN greatest(coalesce(list_position(fields, '取消競價拍賣(流標或取消)'), 0), coalesce(list_position(fields, '取消競價拍賣（流標或取消）'), 0)) > 0 THEN rec[greatest(coalesce(list_position(fields, '取消競價拍賣(流標或取消)'), 0), coalesce(list_position(fields, '取消競價拍賣（流標或取消）'), 0))] END), '^[\s　]+|[\s　]+$', '', 'g'), '') AS cancelled FROM r
