-- @include _samples.sql
-- Per-batch losses of the stand-in scorer.
SELECT batch_id, ctr_loss, watch_loss, cvr_loss, ctr_loss + 0.5 * watch_loss + 0.5 * cvr_loss AS total_loss FROM _batch_loss
