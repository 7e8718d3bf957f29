-- @include _edges.sql
-- Element-wise mean of neighbour vectors per node, one term per edge.
WITH ui AS (SELECT e.item_id AS node_id, p.dense_features AS v FROM _edges e JOIN user_profiles p ON p.user_id = e.user_id
            WHERE p.dense_features IS NOT NULL AND len(p.dense_features) = 32),
iu AS (SELECT e.user_id AS node_id, c.attributes AS v FROM _edges e JOIN item_catalog c ON c.item_id = e.item_id
       WHERE c.attributes IS NOT NULL AND len(c.attributes) = 64),
ex AS (SELECT 'item' AS node_type, node_id, unnest(range(32)) AS i, unnest(v) AS x FROM ui
       UNION ALL SELECT 'user', node_id, unnest(range(64)), unnest(v) FROM iu),
agg AS (SELECT node_type, node_id, i, avg(x::DOUBLE) AS m, count(*) AS terms FROM ex GROUP BY ALL)
SELECT node_type, node_id, max(terms) AS terms, list(m ORDER BY i) AS mean_vector FROM agg GROUP BY node_type, node_id
