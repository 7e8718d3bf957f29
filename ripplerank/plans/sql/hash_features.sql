-- MD5 hash buckets of distinct users (1000), items (5000) and categories (1000).
WITH v AS (SELECT DISTINCT 'user' AS kind, user_id AS value, 1000 AS buckets FROM behavior_events
           UNION SELECT DISTINCT 'item', item_id, 5000 FROM behavior_events
           UNION SELECT DISTINCT 'category', item_category, 1000 FROM behavior_events WHERE item_category IS NOT NULL)
SELECT kind, value, buckets, (('0x' || substr(md5(value), 1, 8))::BIGINT % buckets)::INTEGER AS bucket FROM v
