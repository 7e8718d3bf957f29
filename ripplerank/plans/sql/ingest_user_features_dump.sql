-- @include _json.sql
-- user_features:<user> rows with integer fields or defaults 25, 0, 1.
SELECT substr(store_key, 15) AS user_id, coalesce(jint(store_value, '$.user_age'), 25)::INTEGER AS user_age,
       coalesce(jint(store_value, '$.user_gender'), 0)::INTEGER AS user_gender,
       coalesce(jint(store_value, '$.user_region'), 1)::INTEGER AS user_region
FROM store_dump WHERE starts_with(store_key, 'user_features:')
