-- @include _samples.sql
-- Click, conversion and click-and-convert probabilities of the stand-in scorer.
SELECT msg_offset, 1 / (1 + exp(-ctr_logit)) AS ctr, 1 / (1 + exp(-cvr_logit)) AS cvr,
       1 / (1 + exp(-ctr_logit)) / (1 + exp(-cvr_logit)) AS ctcvr
FROM _samples
