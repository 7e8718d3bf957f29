-- @include _arrivals.sql
-- Click lists after the log ends, late clicks ignored, as of the largest event time.
WITH t AS (SELECT max(event_time) AS as_of FROM _arr),
c AS (SELECT event_id, user_id, item_id, event_time FROM _on_time WHERE behavior_type = 'click'),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) >= INTERVAL 3600 SECOND
                     THEN 1 ELSE 0 END AS brk FROM c),
r AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS run FROM g),
last_run AS (SELECT * FROM r QUALIFY run = max(run) OVER (PARTITION BY user_id)),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS rn FROM last_run)
SELECT user_id, list(item_id ORDER BY rn) AS item_ids, max(event_time) AS last_click_time,
       max(event_time) + INTERVAL 3600 SECOND AS expires_at
FROM n, t WHERE rn <= 10 GROUP BY user_id, t.as_of
HAVING max(event_time) + INTERVAL 3600 SECOND > t.as_of
