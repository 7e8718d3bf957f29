-- @include _samples.sql
-- Valid sample messages with typed features (no defaults) and the parsed sample time.
SELECT msg_offset, user_id, item_id, label, user_age, user_gender, user_region, click_count_1m, expose_count_5m,
       avg_stay_time, item_category_id, behavior_type, stay_time,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN try_strptime(ts_text || '+0000', ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS sample_time
FROM _typed_samples
