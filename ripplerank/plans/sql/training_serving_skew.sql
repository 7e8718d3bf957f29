-- @include _samples.sql
-- Logged counters of the previous day's samples against the sliding windows of that day's log.
WITH s AS (SELECT s.*, epoch_us(try_strptime(ts_text || '+0000', ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])) AS st
           FROM _typed_samples s JOIN sample_messages m USING (msg_offset)
           WHERE NOT regexp_matches(m.value, ':\s*-?(NaN|Infinity)') AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY s.user_id, s.item_id, label, st)),
ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, epoch_us(event_time) AS us FROM previous_day_events),
x AS (SELECT DISTINCT user_id, item_id, us FROM ev WHERE behavior_type = 'expose'),
t AS (SELECT s.msg_offset, max(x.us) AS t FROM s JOIN x ON x.user_id = s.user_id AND x.item_id = s.item_id
        AND CASE WHEN label = 0 THEN x.us = st - 300000000 ELSE x.us > st - 300000000 AND x.us <= st END GROUP BY 1),
uc AS (SELECT user_id, (us // 10000000 - j) * 10000000 + 60000000 AS e, count(*) AS v FROM ev, range(6) r(j) WHERE behavior_type = 'click' GROUP BY ALL),
ie AS (SELECT item_id, (us // 30000000 - j) * 30000000 + 300000000 AS e, count(*) AS v FROM ev, range(10) r(j) WHERE behavior_type = 'expose' GROUP BY ALL),
b AS (SELECT s.*, t FROM s JOIN t USING (msg_offset)),
r AS (SELECT 'click_count_1m' AS feature, t, click_count_1m AS logged, CASE WHEN e + 120000000 > t THEN v ELSE 0 END AS served
      FROM b ASOF LEFT JOIN uc ON b.user_id = uc.user_id AND b.t >= uc.e
      UNION ALL
      SELECT 'expose_count_5m', t, expose_count_5m, CASE WHEN e + 600000000 > t THEN v ELSE 0 END
      FROM b ASOF LEFT JOIN ie ON b.item_id = ie.item_id AND b.t >= ie.e)
SELECT feature, make_timestamptz(t // 3600000000 * 3600000000) AS hour_start, count(*) AS samples,
       count_if(logged = served) AS equal_samples, avg(logged - served) AS mean_difference
FROM r WHERE logged IS NOT NULL GROUP BY 1, 2
