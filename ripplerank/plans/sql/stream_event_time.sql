-- @include _arrivals.sql
-- Watermark each event meets in arrival order, and whether it is late.
SELECT event_id, event_time, wm AS watermark, coalesce(event_time < wm, false) AS is_late FROM _arr
