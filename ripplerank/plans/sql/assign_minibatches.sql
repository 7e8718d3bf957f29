-- @include _samples.sql
-- Position and batch of every sample in a complete batch of 50.
SELECT msg_offset, position, batch_id FROM _batched
