-- Newest counter window per key ending by as_of, unless its time to live has passed.
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, epoch_us(event_time) AS us FROM behavior_events),
win AS (
  SELECT 'user_click_count_1m' AS feature_type, user_id AS entity_id, (us // 10000000 - j) * 10000000 + 60000000 AS e,
         120000000 AS ttl FROM ev, range(6) t(j) WHERE behavior_type = 'click'
  UNION ALL
  SELECT 'item_expose_count_5m', item_id, (us // 30000000 - j) * 30000000 + 300000000, 600000000
  FROM ev, range(10) t(j) WHERE behavior_type = 'expose'),
cnt AS (SELECT feature_type, entity_id, e, ttl, count(*) AS v FROM win GROUP BY ALL),
nowt AS (SELECT epoch_us(TIMESTAMPTZ '2026-05-05 00:00:00+00') AS t),
latest AS (SELECT feature_type, entity_id, arg_max(v, e) AS v, max(e) AS e, any_value(ttl) AS ttl
           FROM cnt, nowt WHERE e <= t GROUP BY feature_type, entity_id)
SELECT feature_type, entity_id, v AS feature_value, make_timestamptz(e) AS feature_ts, make_timestamptz(e + ttl) AS expires_at
FROM latest, nowt WHERE e + ttl > t
