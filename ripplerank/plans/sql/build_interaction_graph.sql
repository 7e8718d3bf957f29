-- @include _edges.sql
-- Forward and reverse click edges.
SELECT 'clicks' AS relation, event_id, user_id AS src_id, item_id AS dst_id FROM _edges
UNION ALL SELECT 'rev_clicks', event_id, item_id, user_id FROM _edges
