-- @include _json.sql
-- Stored item counters and average stay per active item, zero defaults.
SELECT i.item_id, coalesce(jint(d.store_value, '$.click_count_1m'), 0)::BIGINT AS click_count_1m,
       coalesce(jint(d.store_value, '$.expose_count_5m'), 0)::BIGINT AS expose_count_5m,
       coalesce(jnum(d.store_value, '$.avg_stay_time'), 0)::DOUBLE AS avg_stay_time
FROM (SELECT DISTINCT item_id FROM behavior_events) i LEFT JOIN store_dump d ON d.store_key = 'item_features:' || i.item_id
