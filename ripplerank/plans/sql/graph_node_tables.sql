-- @include _edges.sql
-- Nodes with a click edge and their stored features.
SELECT 'user' AS node_type, n.user_id AS node_id, p.dense_features AS features
FROM (SELECT DISTINCT user_id FROM _edges) n LEFT JOIN user_profiles p ON p.user_id = n.user_id
UNION ALL
SELECT 'item', n.item_id, c.attributes FROM (SELECT DISTINCT item_id FROM _edges) n LEFT JOIN item_catalog c ON c.item_id = n.item_id
