-- Samples by the hourly micro-batch that emits them; each batch's watermark is that of the batches before it.
WITH ev AS (SELECT DISTINCT *, epoch_us(ingest_time) // 3600000000 AS h FROM behavior_events),
tops AS (SELECT h, max(event_time) AS top FROM ev GROUP BY h UNION ALL SELECT max(h) + 1, NULL FROM ev),
batches AS (SELECT h, row_number() OVER (ORDER BY h) - 1 AS batch_id,
                   max(top) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm FROM tops),
on_time AS (SELECT ev.* FROM ev JOIN batches USING (h) WHERE wm IS NULL OR event_time >= wm),
x AS (SELECT * FROM on_time WHERE behavior_type = 'expose'
      QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, item_id, event_time)),
e AS (SELECT * FROM on_time WHERE behavior_type IN ('click', 'like', 'finish')),
m AS (SELECT x.event_id AS xid, arg_min(e.event_id, (e.event_time, e.event_id)) AS mid
      FROM x JOIN e ON x.user_id = e.user_id AND x.item_id = e.item_id
       AND (e.event_time > x.event_time OR (e.event_time = x.event_time AND e.event_id > x.event_id))
      GROUP BY x.event_id),
j AS (SELECT x.event_id AS exposure_event_id, x.user_id, x.item_id, x.event_time AS exposure_time, e.behavior_type AS m_type,
             e.stay_time AS m_stay, e.event_time AS m_time,
             coalesce(epoch_us(e.event_time) - epoch_us(x.event_time) < 300000000, false) AS pos
      FROM x LEFT JOIN m ON x.event_id = m.xid LEFT JOIN e ON e.event_id = m.mid),
s AS (SELECT exposure_event_id, user_id, item_id, pos::INTEGER AS label, CASE WHEN pos THEN m_type ELSE 'expose' END AS behavior_type,
             CASE WHEN pos THEN m_stay ELSE 0 END AS stay_time, exposure_time,
             CASE WHEN pos THEN m_time ELSE exposure_time + INTERVAL 300 SECOND END AS sample_time FROM j)
SELECT s.*, min(batch_id)::INTEGER AS emit_batch FROM s JOIN batches ON wm > sample_time GROUP BY ALL
