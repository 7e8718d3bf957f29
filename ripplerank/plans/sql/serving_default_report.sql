-- @include _json.sql
-- Active users and items by the state of their stored record.
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id FROM behavior_events),
active AS (SELECT 'user' AS side, 'user_features:' || user_id AS k, count(*) AS n FROM ev GROUP BY ALL
           UNION ALL SELECT 'item', 'item_features:' || item_id, count(*) FROM ev GROUP BY ALL),
s AS (SELECT side, n, CASE
        WHEN d.store_key IS NULL THEN 'missing' WHEN store_value IS NULL OR NOT jobj(store_value) THEN 'unreadable'
        WHEN side = 'user' AND jint(store_value, '$.user_age') IS NOT NULL AND jint(store_value, '$.user_gender') IS NOT NULL
             AND jint(store_value, '$.user_region') IS NOT NULL THEN 'complete'
        WHEN side = 'item' AND jint(store_value, '$.click_count_1m') IS NOT NULL AND jint(store_value, '$.expose_count_5m') IS NOT NULL
             AND jnum(store_value, '$.avg_stay_time') IS NOT NULL THEN 'complete'
        ELSE 'incomplete' END AS state
      FROM active LEFT JOIN store_dump d ON d.store_key = k)
SELECT side, state, count(*) AS entities, sum(n)::BIGINT AS events FROM s GROUP BY ALL
