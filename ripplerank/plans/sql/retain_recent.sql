-- @include _samples.sql
-- The 1000 newest valid samples.
SELECT msg_offset, user_id, item_id, label FROM _samples ORDER BY msg_offset DESC LIMIT 1000
