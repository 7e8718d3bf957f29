-- Store records produced by each click (counter and sequence) and exposure (counter).
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, event_time FROM behavior_events)
SELECT event_id, 'user_click_count_1m' AS feature_type, user_id, CAST(NULL AS VARCHAR) AS item_id,
       CAST(1 AS BIGINT) AS feature_value, event_time AS feature_ts FROM ev WHERE behavior_type = 'click'
UNION ALL
SELECT event_id, 'user_click_sequence', user_id, item_id, CAST(NULL AS BIGINT), event_time FROM ev WHERE behavior_type = 'click'
UNION ALL
SELECT event_id, 'item_expose_count_5m', CAST(NULL AS VARCHAR), item_id, CAST(1 AS BIGINT), event_time FROM ev WHERE behavior_type = 'expose'
