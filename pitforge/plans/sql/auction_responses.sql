-- First-listing auctions from raw responses: the last delivered record of each (code, bid_start), with status (today 2027-01-01).
WITH headers(header, name) AS (VALUES
    ('證券名稱', 'name'),
    ('證券代號', 'code'),
    ('發行市場', 'market'),
    ('發行性質', 'issue_type'),
    ('競拍方式', 'auction_method'),
    ('投標開始日', 'bid_start'),
    ('投標結束日', 'bid_end'),
    ('投標截止日', 'bid_end'),
    ('開標日期', 'open_date'),
    ('撥券日期(上市、上櫃日期)', 'listing_date'),
    ('主辦券商', 'underwriter'),
    ('競拍數量(張)', 'lots_offered'),
    ('競拍股數', 'lots_offered'),
    ('最低投標價格(元)', 'floor_price'),
    ('最低每標單位(張)', 'min_lots'),
    ('最低每標單投標數量(張)', 'min_lots'),
    ('最高投(得)標數量(張)', 'max_lots'),
    ('保證金成數(%)', 'deposit_pct'),
    ('每一投標單投標處理費(元)', 'bid_fee'),
    ('得標總金額(元)', 'total_won'),
    ('得標手續費率(%)', 'win_fee_pct'),
    ('合格投標數量(張)', 'valid_lots'),
    ('最低得標價格(元)', 'min_win_price'),
    ('最高得標價格(元)', 'max_win_price'),
    ('得標加權平均價格(元)', 'avg_win_price'),
    ('實際承銷價格(元)', 'offer_price'),
    ('總合格件', 'valid_bids'),
    ('取消競價拍賣(流標或取消)', 'cancelled'),
    ('取消競價拍賣（流標或取消）', 'cancelled')
), bodies AS (
  SELECT payload_id, fetched_at, try(from_json(body, '{"fields":["VARCHAR"],"data":[["VARCHAR"]]}')) AS j
  FROM feed_payloads WHERE source = 'auction'
), records AS (
  SELECT payload_id, fetched_at, j.fields AS fields, unnest(j.data) AS record, generate_subscripts(j.data, 1) AS record_no FROM bodies
), cells AS (
  SELECT payload_id, fetched_at, record_no, unnest(fields) AS header, unnest(record) AS value FROM records
), bound AS (
  SELECT payload_id, fetched_at, record_no, name, nullif(regexp_replace(value, '^[\s　]+|[\s　]+$', '', 'g'), '') AS value
  FROM cells JOIN headers ON regexp_replace(cells.header, '^[\s　]+|[\s　]+$', '', 'g') = headers.header
), typed AS (
  SELECT payload_id, fetched_at, record_no,
         any_value(value) FILTER (name = 'code') AS code,
         try_strptime(any_value(value) FILTER (name = 'bid_start'), '%Y/%m/%d')::DATE AS bid_start,
         any_value(value) FILTER (name = 'name') AS name,
         any_value(value) FILTER (name = 'market') AS market,
         any_value(value) FILTER (name = 'issue_type') AS issue_type,
         any_value(value) FILTER (name = 'auction_method') AS auction_method,
         any_value(value) FILTER (name = 'underwriter') AS underwriter,
         any_value(value) FILTER (name = 'cancelled') AS cancelled,
         try_strptime(any_value(value) FILTER (name = 'open_date'), '%Y/%m/%d')::DATE AS open_date,
         try_strptime(any_value(value) FILTER (name = 'bid_end'), '%Y/%m/%d')::DATE AS bid_end,
         try_strptime(any_value(value) FILTER (name = 'listing_date'), '%Y/%m/%d')::DATE AS listing_date,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'lots_offered'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'lots_offered'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS lots_offered,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'min_lots'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'min_lots'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS min_lots,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'max_lots'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'max_lots'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS max_lots,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'deposit_pct'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'deposit_pct'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS deposit_pct,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'bid_fee'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'bid_fee'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS bid_fee,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'valid_bids'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'valid_bids'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS valid_bids,
         trunc(CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'valid_lots'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'valid_lots'), '[,\s　]', '', 'g') AS DOUBLE) END)::BIGINT AS valid_lots,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'floor_price'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'floor_price'), '[,\s　]', '', 'g') AS DOUBLE) END AS floor_price,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'total_won'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'total_won'), '[,\s　]', '', 'g') AS DOUBLE) END AS total_won,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'win_fee_pct'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'win_fee_pct'), '[,\s　]', '', 'g') AS DOUBLE) END AS win_fee_pct,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'min_win_price'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'min_win_price'), '[,\s　]', '', 'g') AS DOUBLE) END AS min_win_price,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'max_win_price'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'max_win_price'), '[,\s　]', '', 'g') AS DOUBLE) END AS max_win_price,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'avg_win_price'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'avg_win_price'), '[,\s　]', '', 'g') AS DOUBLE) END AS avg_win_price,
         CASE WHEN isfinite(try_cast(regexp_replace(any_value(value) FILTER (name = 'offer_price'), '[,\s　]', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(any_value(value) FILTER (name = 'offer_price'), '[,\s　]', '', 'g') AS DOUBLE) END AS offer_price
  FROM bound GROUP BY payload_id, fetched_at, record_no
), listed AS (
  SELECT * REPLACE (CASE WHEN market LIKE '%初上市%' THEN '初上市' WHEN market LIKE '%初上櫃%' THEN '初上櫃' ELSE issue_type END AS issue_type)
  FROM typed WHERE code IS NOT NULL AND bid_start IS NOT NULL AND cancelled IS DISTINCT FROM 'Y'
)
SELECT code, bid_start, name, market, issue_type, auction_method, underwriter, cancelled, open_date, bid_end, listing_date, lots_offered, min_lots, max_lots, deposit_pct, bid_fee, valid_bids, valid_lots, floor_price, total_won, win_fee_pct, min_win_price, max_win_price, avg_win_price, offer_price,
       CASE WHEN bid_start > DATE '2027-01-01' THEN 'crawling'
            WHEN listing_date <= DATE '2027-01-01' THEN 'all_complete' ELSE 'features_complete' END AS status
FROM listed WHERE issue_type LIKE '%初上市%' OR issue_type LIKE '%初上櫃%'
QUALIFY row_number() OVER (PARTITION BY code, bid_start ORDER BY fetched_at DESC, payload_id DESC, record_no DESC) = 1
