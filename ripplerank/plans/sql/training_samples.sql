-- @include _labelled.sql
-- Positive and negative samples of all matured exposures.
SELECT exposure_event_id, user_id, item_id, label,
       CASE WHEN label = 1 THEN m_type ELSE 'expose' END AS behavior_type,
       CASE WHEN label = 1 THEN m_stay ELSE 0 END AS stay_time,
       exposure_time,
       CASE WHEN label = 1 THEN m_time ELSE exposure_time + INTERVAL 300 SECOND END AS sample_time
FROM labelled WHERE label IS NOT NULL
