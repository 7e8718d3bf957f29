-- @include _labelled.sql
-- Exposures with no engagement within 300 s whose deadline has passed.
SELECT exposure_event_id, user_id, item_id, exposure_time, exposure_time + INTERVAL 300 SECOND AS sample_time
FROM labelled WHERE label = 0
