-- @include _collection.sql
-- Latest valid 128-wide vector per item and its batch.
SELECT item_id, embedding, upsert_batch FROM _collection
