-- One sequence record per distinct click event.
SELECT DISTINCT event_id, 'user_click_sequence' AS feature_type, user_id, item_id,
       CAST(NULL AS BIGINT) AS feature_value, event_time AS feature_ts
FROM behavior_events WHERE behavior_type = 'click'
