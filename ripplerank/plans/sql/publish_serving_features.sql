-- Features of every known or active user and item; counters are those of the newest ended window that has not expired.
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, epoch_us(event_time) AS us FROM behavior_events),
win AS (
  SELECT 'user' AS side, user_id AS id, 'click_count_1m' AS feature, (us // 10000000 - j) * 10000000 + 60000000 AS e, 120000000 AS ttl
  FROM ev, range(6) t(j) WHERE behavior_type = 'click'
  UNION ALL
  SELECT 'item', item_id, 'click_count_1m', (us // 10000000 - j) * 10000000 + 60000000, 120000000 FROM ev, range(6) t(j) WHERE behavior_type = 'click'
  UNION ALL
  SELECT 'item', item_id, 'expose_count_5m', (us // 30000000 - j) * 30000000 + 300000000, 600000000 FROM ev, range(10) t(j) WHERE behavior_type = 'expose'),
cnt AS (SELECT side, id, feature, e, ttl, count(*) AS v FROM win GROUP BY ALL),
latest AS (SELECT side, id, feature, arg_max(v, e) AS v FROM cnt
           WHERE e <= epoch_us(TIMESTAMPTZ '2026-05-05 00:00:00+00') GROUP BY side, id, feature, ttl
           HAVING max(e) + ttl > epoch_us(TIMESTAMPTZ '2026-05-05 00:00:00+00')),
u AS (SELECT user_id AS id FROM user_profiles UNION SELECT user_id FROM behavior_events),
i AS (SELECT item_id AS id FROM item_catalog UNION SELECT item_id FROM behavior_events),
want AS (SELECT 'user' AS side, id, unnest(['user_age', 'user_gender', 'user_region', 'click_count_1m']) AS feature FROM u
         UNION ALL SELECT 'item', id, unnest(['click_count_1m', 'expose_count_5m', 'avg_stay_time']) FROM i)
SELECT w.side, w.id AS entity_id, w.feature, CASE w.feature
         WHEN 'user_age' THEN coalesce(p.user_age, 25) WHEN 'user_gender' THEN coalesce(p.user_gender, 0)
         WHEN 'user_region' THEN coalesce(p.user_region, 1) WHEN 'avg_stay_time' THEN coalesce(c.avg_stay_time, 0)
         ELSE coalesce(l.v, 0) END::DOUBLE AS value
FROM want w LEFT JOIN user_profiles p ON w.side = 'user' AND p.user_id = w.id
LEFT JOIN item_catalog c ON w.side = 'item' AND c.item_id = w.id
LEFT JOIN latest l ON l.side = w.side AND l.id = w.id AND l.feature = w.feature
