CREATE OR REPLACE TEMP VIEW _collection AS
SELECT item_id, arg_max(embedding, upsert_batch) AS embedding, max(upsert_batch) AS upsert_batch
FROM (SELECT DISTINCT * FROM item_vectors) WHERE embedding IS NOT NULL AND len(embedding) = 128 GROUP BY item_id;
CREATE OR REPLACE TEMP MACRO vnorm(v) AS sqrt(list_sum(list_transform(v, lambda x: x::DOUBLE * x::DOUBLE)));
CREATE OR REPLACE TEMP MACRO vcos(u, v) AS CASE WHEN vnorm(u) > 0 AND vnorm(v) > 0
  THEN list_sum(list_transform(list_zip(u, v), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) / (vnorm(u) * vnorm(v)) ELSE 0 END;
CREATE OR REPLACE TEMP VIEW _scores AS
SELECT u.user_id, c.item_id, vcos(u.embedding, c.embedding) AS score FROM user_vectors u, _collection c;
