-- @include _json.sql
-- item_features:<item> rows with integer counters, numeric stay, zero defaults.
SELECT substr(store_key, 15) AS item_id, coalesce(jint(store_value, '$.click_count_1m'), 0)::BIGINT AS click_count_1m,
       coalesce(jint(store_value, '$.expose_count_5m'), 0)::BIGINT AS expose_count_5m,
       coalesce(jnum(store_value, '$.avg_stay_time'), 0)::DOUBLE AS avg_stay_time
FROM store_dump WHERE starts_with(store_key, 'item_features:')
