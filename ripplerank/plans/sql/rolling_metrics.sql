-- @include _samples.sql
-- Mean loss and AUC over the last 100 batches.
WITH per AS (SELECT l.batch_id, ctr_loss + 0.5 * watch_loss + 0.5 * cvr_loss AS loss, a.auc
             FROM _batch_loss l JOIN _batch_auc a ON a.batch_id = l.batch_id)
SELECT batch_id, avg(loss) OVER w AS mean_loss, avg(auc) OVER w AS mean_auc, (count(*) OVER w)::INTEGER AS window_batches
FROM per WINDOW w AS (ORDER BY batch_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
