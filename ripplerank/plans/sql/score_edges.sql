-- @include _edges.sql
-- @include _collection.sql
-- Dot product of user and item vectors per click edge that has both.
SELECT e.event_id, e.user_id, e.item_id,
       list_sum(list_transform(list_zip(u.embedding, c.embedding), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) AS score
FROM _edges e JOIN user_vectors u ON u.user_id = e.user_id JOIN _collection c ON 'item_' || c.item_id = e.item_id
