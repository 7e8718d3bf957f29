CREATE OR REPLACE TEMP VIEW _arr AS
WITH ev AS (SELECT DISTINCT * FROM behavior_events)
SELECT *, max(event_time) OVER (ORDER BY ingest_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
       max(event_time) OVER (ORDER BY ingest_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm
FROM ev;
CREATE OR REPLACE TEMP VIEW _on_time AS SELECT * FROM _arr WHERE wm IS NULL OR event_time >= wm;
