-- @include _collection.sql
-- Collection vectors at unit length; zero vectors stay zero.
SELECT item_id, list_transform(embedding, lambda x: CASE WHEN vnorm(embedding) > 0 THEN x::DOUBLE / vnorm(embedding) ELSE 0 END) AS embedding
FROM _collection
