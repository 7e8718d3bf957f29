-- Click, expose and engagement routes of the distinct events.
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, event_time FROM behavior_events)
SELECT 'click' AS route, * FROM ev WHERE behavior_type = 'click'
UNION ALL SELECT 'expose', * FROM ev WHERE behavior_type = 'expose'
UNION ALL SELECT 'engagement', * FROM ev WHERE behavior_type IN ('click', 'like', 'finish')
