-- @include _samples.sql
-- Click and conversion probabilities of the stand-in scorer blended 0.7 / 0.3.
SELECT msg_offset, 1 / (1 + exp(-ctr_logit)) AS ctr, watch_pred AS watch_time, 1 / (1 + exp(-cvr_logit)) AS cvr,
       0.7 / (1 + exp(-ctr_logit)) + 0.3 / (1 + exp(-cvr_logit)) AS score
FROM _samples
