-- @include _arrivals.sql
-- Hourly count of events behind the 5 s arrival watermark and their largest lateness.
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE event_time < wm) AS late_events,
       max((epoch_us(wm) - epoch_us(event_time)) / 1e6) FILTER (WHERE event_time < wm) AS max_lateness_s
FROM _arr GROUP BY 1
