-- Last ten clicks of each user's current list (split at gaps of an hour), newest first.
WITH c AS (SELECT DISTINCT event_id, user_id, item_id, event_time FROM behavior_events
           WHERE behavior_type = 'click' AND event_time <= TIMESTAMPTZ '2026-05-05 00:00:00+00'),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) >= INTERVAL 3600 SECOND
                     THEN 1 ELSE 0 END AS brk FROM c),
r AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS run FROM g),
last_run AS (SELECT * FROM r QUALIFY run = max(run) OVER (PARTITION BY user_id)),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS rn FROM last_run)
SELECT user_id, list(item_id ORDER BY rn) AS item_ids, max(event_time) AS last_click_time,
       max(event_time) + INTERVAL 3600 SECOND AS expires_at
FROM n WHERE rn <= 10 GROUP BY user_id
HAVING max(event_time) + INTERVAL 3600 SECOND > TIMESTAMPTZ '2026-05-05 00:00:00+00'
