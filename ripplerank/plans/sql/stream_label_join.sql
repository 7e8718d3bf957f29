-- @include _arrivals.sql
-- Samples emitted by the stream labeller by the final watermark, late events ignored.
WITH ev AS (SELECT * FROM _on_time),
nowt AS (SELECT max(event_time) - INTERVAL 5 SECOND AS as_of FROM _arr),
x AS (SELECT * FROM ev WHERE behavior_type = 'expose'
      QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, item_id, event_time)),
e AS (SELECT * FROM ev WHERE behavior_type IN ('click', 'like', 'finish')),
m AS (SELECT x.event_id AS xid, arg_min(e.event_id, (e.event_time, e.event_id)) AS mid
      FROM x JOIN e ON x.user_id = e.user_id AND x.item_id = e.item_id
       AND (e.event_time > x.event_time OR (e.event_time = x.event_time AND e.event_id > x.event_id))
      GROUP BY x.event_id),
j AS (SELECT x.event_id AS exposure_event_id, x.user_id, x.item_id, x.event_time AS exposure_time,
             e.behavior_type AS m_type, e.stay_time AS m_stay, e.event_time AS m_time, nowt.as_of
      FROM x CROSS JOIN nowt LEFT JOIN m ON x.event_id = m.xid LEFT JOIN e ON e.event_id = m.mid),
l AS (SELECT *, CASE WHEN m_time IS NOT NULL AND epoch_us(m_time) - epoch_us(exposure_time) < 300000000 AND m_time <= as_of THEN 1
                     WHEN NOT (m_time IS NOT NULL AND epoch_us(m_time) - epoch_us(exposure_time) < 300000000)
                          AND exposure_time + INTERVAL 300 SECOND <= as_of THEN 0 END AS label FROM j)
SELECT exposure_event_id, user_id, item_id, label, CASE WHEN label = 1 THEN m_type ELSE 'expose' END AS behavior_type,
       CASE WHEN label = 1 THEN m_stay ELSE 0 END AS stay_time, exposure_time,
       CASE WHEN label = 1 THEN m_time ELSE exposure_time + INTERVAL 300 SECOND END AS sample_time
FROM l WHERE label IS NOT NULL
