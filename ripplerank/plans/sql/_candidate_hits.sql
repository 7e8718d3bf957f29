-- @include _hybrid.sql
-- Users with candidates and next-day engagements, and those who meet, by the number of events before.
WITH engaged AS (SELECT DISTINCT user_id, item_id FROM next_day_events WHERE behavior_type IN ('click', 'like', 'finish')),
n AS (SELECT user_id, count(DISTINCT event_id) AS events FROM behavior_events GROUP BY user_id),
u AS (SELECT c.user_id, bool_or(e.item_id IS NOT NULL) AS hit FROM merged('_cf_cut') c
      LEFT JOIN engaged e ON c.user_id = e.user_id AND c.item_id = e.item_id
      WHERE c.user_id IN (SELECT user_id FROM engaged) GROUP BY c.user_id)
SELECT CASE WHEN events IS NULL THEN 'none' WHEN events < 10 THEN 'low' WHEN events < 100 THEN 'medium' ELSE 'high' END AS activity,
       count(*) AS users, count(*) FILTER (hit) AS candidate_hit_users
FROM u LEFT JOIN n USING (user_id) GROUP BY ALL
