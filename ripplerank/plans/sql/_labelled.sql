WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, stay_time, item_category, event_time FROM behavior_events),
x AS (SELECT * FROM ev WHERE behavior_type = 'expose'
      QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, item_id, event_time)),
e AS (SELECT * FROM ev WHERE behavior_type IN ('click', 'like', 'finish')),
m AS (SELECT x.event_id AS xid, arg_min(e.event_id, (e.event_time, e.event_id)) AS mid
      FROM x JOIN e ON x.user_id = e.user_id AND x.item_id = e.item_id
       AND (e.event_time > x.event_time OR (e.event_time = x.event_time AND e.event_id > x.event_id))
      GROUP BY x.event_id),
j AS (SELECT x.event_id AS exposure_event_id, x.user_id, x.item_id, x.item_category, x.event_time AS exposure_time,
             e.event_id AS engagement_event_id, e.behavior_type AS m_type, e.stay_time AS m_stay, e.event_time AS m_time,
             TIMESTAMPTZ '2026-05-05 00:00:00+00' AS as_of
      FROM x LEFT JOIN m ON x.event_id = m.xid LEFT JOIN e ON e.event_id = m.mid),
labelled AS (
  SELECT *, CASE WHEN m_time IS NOT NULL AND epoch_us(m_time) - epoch_us(exposure_time) < 300000000 AND m_time <= as_of THEN 1
                 WHEN NOT (m_time IS NOT NULL AND epoch_us(m_time) - epoch_us(exposure_time) < 300000000)
                      AND exposure_time + INTERVAL 300 SECOND <= as_of THEN 0 END AS label
  FROM j)
