-- One row per event id; redelivered copies are identical rows.
SELECT DISTINCT * FROM behavior_events
