-- @include _labelled.sql
-- Positive exposures with the engagement that labelled them.
SELECT exposure_event_id, user_id, item_id, exposure_time, engagement_event_id, m_type AS behavior_type,
       m_stay AS stay_time, m_time AS sample_time
FROM labelled WHERE label = 1
