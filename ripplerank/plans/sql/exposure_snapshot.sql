-- Seven model features of each surviving exposure at exposure time (as-of joins to the counters).
WITH ev AS (SELECT DISTINCT event_id, user_id, item_id, behavior_type, item_category, event_time FROM behavior_events),
x AS (SELECT * FROM ev WHERE behavior_type = 'expose' QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, item_id, event_time)),
uc AS (SELECT user_id, (epoch_us(event_time) // 10000000 - j) * 10000000 + 60000000 AS e, count(*) AS v
       FROM ev, range(6) t(j) WHERE behavior_type = 'click' GROUP BY ALL),
ie AS (SELECT item_id, (epoch_us(event_time) // 30000000 - j) * 30000000 + 300000000 AS e, count(*) AS v
       FROM ev, range(10) t(j) WHERE behavior_type = 'expose' GROUP BY ALL),
xu AS (SELECT x.*, epoch_us(x.event_time) AS t FROM x),
a AS (SELECT xu.*, uc.e AS ue, uc.v AS uv FROM xu ASOF LEFT JOIN uc ON xu.user_id = uc.user_id AND xu.t >= uc.e),
b AS (SELECT a.*, ie.e AS ie_e, ie.v AS iv FROM a ASOF LEFT JOIN ie ON a.item_id = ie.item_id AND a.t >= ie.e)
SELECT b.event_id AS exposure_event_id, b.user_id, b.item_id, b.event_time AS exposure_time,
       coalesce(p.user_age, 25) AS user_age, coalesce(p.user_gender, 0) AS user_gender, coalesce(p.user_region, 1) AS user_region,
       CASE WHEN ue + 120000000 > t THEN uv ELSE 0 END::BIGINT AS click_count_1m,
       CASE WHEN ie_e + 600000000 > t THEN iv ELSE 0 END::BIGINT AS expose_count_5m,
       coalesce(c.avg_stay_time, 0)::DOUBLE AS avg_stay_time,
       (('0x' || substr(md5(coalesce(b.item_category, 'unknown')), 1, 8))::BIGINT % 1000)::INTEGER AS item_category_id
FROM b LEFT JOIN user_profiles p ON p.user_id = b.user_id LEFT JOIN item_catalog c ON c.item_id = b.item_id
