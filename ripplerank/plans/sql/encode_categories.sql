-- Dense 0-based codes of distinct users, items and categories in byte order.
WITH v AS (SELECT DISTINCT 'user' AS kind, user_id AS value FROM behavior_events
           UNION SELECT DISTINCT 'item', item_id FROM behavior_events
           UNION SELECT DISTINCT 'category', item_category FROM behavior_events WHERE item_category IS NOT NULL)
SELECT kind, value, (row_number() OVER (PARTITION BY kind ORDER BY value) - 1)::INTEGER AS code FROM v
