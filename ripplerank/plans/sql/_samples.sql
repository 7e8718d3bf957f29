-- @include _json.sql
CREATE OR REPLACE TEMP VIEW _typed_samples AS
SELECT msg_offset, jstr(value, '$.user_id') AS user_id, jstr(value, '$.item_id') AS item_id,
       jint(value, '$.label')::INTEGER AS label,
       jint(value, '$.features.user_age')::INTEGER AS user_age, jint(value, '$.features.user_gender')::INTEGER AS user_gender,
       jint(value, '$.features.user_region')::INTEGER AS user_region, jint(value, '$.features.click_count_1m') AS click_count_1m,
       jint(value, '$.features.expose_count_5m') AS expose_count_5m,
       CASE WHEN isfinite(jnum(value, '$.features.avg_stay_time')) THEN jnum(value, '$.features.avg_stay_time') END AS avg_stay_time,
       jint(value, '$.features.item_category_id')::INTEGER AS item_category_id,
       jstr(value, '$.behavior_type') AS behavior_type, jint(value, '$.stay_time')::INTEGER AS stay_time,
       jstr(value, '$.timestamp') AS ts_text
FROM sample_messages
WHERE jstr(value, '$.user_id') IS NOT NULL AND jstr(value, '$.item_id') IS NOT NULL AND jint(value, '$.label') IN (0, 1);
CREATE OR REPLACE TEMP VIEW _samples AS
SELECT msg_offset, user_id, item_id, label, coalesce(user_age, 25) AS user_age, coalesce(user_gender, 0) AS user_gender,
       coalesce(user_region, 1) AS user_region, coalesce(click_count_1m, 0) AS click_count_1m,
       coalesce(expose_count_5m, 0) AS expose_count_5m, coalesce(avg_stay_time, 0) AS avg_stay_time, item_category_id,
       behavior_type, stay_time, coalesce(stay_time, 0) AS stay,
       0.5::DOUBLE * coalesce(click_count_1m, 0) - 0.2::DOUBLE * coalesce(expose_count_5m, 0) AS ctr_logit,
       coalesce(avg_stay_time, 0)::DOUBLE AS watch_pred, 0.05::DOUBLE * (coalesce(user_age, 25) - 40) AS cvr_logit
FROM _typed_samples;
CREATE OR REPLACE TEMP VIEW _batched AS
WITH n AS (SELECT *, row_number() OVER (ORDER BY msg_offset) - 1 AS position, count(*) OVER () AS total FROM _samples)
SELECT *, position // 50 AS batch_id FROM n WHERE position < (total // 50) * 50;
CREATE OR REPLACE TEMP MACRO softplus(t) AS greatest(t, 0) + ln(1 + exp(-abs(t)));
CREATE OR REPLACE TEMP VIEW _batch_loss AS
SELECT batch_id, avg(softplus(ctr_logit) - ctr_logit * label) AS ctr_loss, avg(power(watch_pred - stay, 2)) AS watch_loss,
       avg(softplus(cvr_logit * label) - cvr_logit * label * (CASE WHEN stay > 10 THEN 1 ELSE 0 END) * label) AS cvr_loss
FROM _batched GROUP BY batch_id;
CREATE OR REPLACE TEMP VIEW _batch_auc AS
WITH p AS (SELECT a.batch_id, sum(CASE WHEN a.ctr_logit > b.ctr_logit THEN 1.0 WHEN a.ctr_logit = b.ctr_logit THEN 0.5 ELSE 0 END) AS hits,
                  count(*) AS pairs
           FROM _batched a JOIN _batched b ON a.batch_id = b.batch_id AND a.label = 1 AND b.label = 0 GROUP BY a.batch_id)
SELECT DISTINCT x.batch_id, CASE WHEN p.pairs > 0 THEN p.hits / p.pairs ELSE 0.5 END AS auc
FROM _batched x LEFT JOIN p ON p.batch_id = x.batch_id;
