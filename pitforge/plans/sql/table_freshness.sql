-- Row count and newest landing time per landed table.
SELECT 'auctions' AS table_name, count(*)::BIGINT AS row_count, max(fetched_at) AS newest FROM auctions
UNION ALL SELECT 'daily_bars', count(*)::BIGINT, max(fetched_at) FROM daily_bars
UNION ALL SELECT 'feed_payloads', count(*)::BIGINT, max(fetched_at) FROM feed_payloads
