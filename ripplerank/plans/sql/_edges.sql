CREATE OR REPLACE TEMP VIEW _edges AS
SELECT DISTINCT event_id, user_id, item_id FROM behavior_events WHERE behavior_type = 'click';
