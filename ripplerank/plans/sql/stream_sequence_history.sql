-- @include _json.sql
WITH m AS (SELECT msg_offset, broker_time, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS v FROM behavior_messages),
j AS (SELECT msg_offset, broker_time, CASE WHEN json_valid(v) THEN v::JSON END AS v FROM m),
c AS (SELECT msg_offset, broker_time, v->>'$.user_id' AS user_id, v->>'$.item_id' AS item_id FROM j
      WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.user_id') = 'VARCHAR' AND json_type(v, '$.item_id') = 'VARCHAR'
        AND json_type(v, '$.behavior_type') = 'VARCHAR' AND v->>'$.behavior_type' = 'click'),
g AS (SELECT *, coalesce(epoch_us(broker_time) - lag(epoch_us(broker_time)) OVER w >= 3600000000, false) AS fresh
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY broker_time, msg_offset)),
r AS (SELECT *, count_if(fresh) OVER (PARTITION BY user_id ORDER BY broker_time, msg_offset ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT msg_offset, user_id,
       list_reverse(list(item_id) OVER (PARTITION BY user_id, run ORDER BY broker_time, msg_offset ROWS 9 PRECEDING)) AS item_ids,
       broker_time AS feature_ts, broker_time + INTERVAL 3600 SECOND AS expires_at
FROM r
