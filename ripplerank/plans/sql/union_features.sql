-- Windowed click counts, windowed exposure counts and click-sequence records in one table.
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, epoch_us(event_time) AS us, event_time FROM behavior_events),
uc AS (SELECT user_id, (us // 10000000 - j) * 10000000 AS s FROM ev, range(6) t(j) WHERE behavior_type = 'click'),
ie AS (SELECT item_id, (us // 30000000 - j) * 30000000 AS s FROM ev, range(10) t(j) WHERE behavior_type = 'expose')
SELECT 'user_click_count_1m' AS feature_type, user_id, CAST(NULL AS VARCHAR) AS item_id, count(*) AS feature_value,
       make_timestamptz(s + 60000000) AS feature_ts FROM uc GROUP BY user_id, s
UNION ALL
SELECT 'item_expose_count_5m', CAST(NULL AS VARCHAR), item_id, count(*), make_timestamptz(s + 300000000) FROM ie GROUP BY item_id, s
UNION ALL
SELECT 'user_click_sequence', user_id, item_id, CAST(NULL AS BIGINT), event_time FROM ev WHERE behavior_type = 'click'
