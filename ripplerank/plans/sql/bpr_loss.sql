-- @include _edges.sql
-- @include _collection.sql
-- Mean softplus(neg - pos) with the next unclicked collection item as the negative.
WITH used AS (SELECT e.event_id, e.user_id, c.item_id AS n, u.embedding AS uv, c.embedding AS iv
              FROM _edges e JOIN user_vectors u ON u.user_id = e.user_id JOIN _collection c ON 'item_' || c.item_id = e.item_id),
clicked AS (SELECT DISTINCT user_id, item_id FROM _edges),
cand AS (SELECT used.event_id, c.item_id AS cid, c.embedding AS cv,
                CASE WHEN c.item_id > used.n THEN 0 ELSE 1 END AS wrap
         FROM used JOIN _collection c ON c.item_id <> used.n
         WHERE NOT EXISTS (SELECT 1 FROM clicked k WHERE k.user_id = used.user_id AND k.item_id = 'item_' || c.item_id)),
neg AS (SELECT event_id, arg_min(cv, (wrap, cid)) AS nv FROM cand GROUP BY event_id),
s AS (SELECT list_sum(list_transform(list_zip(uv, iv), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) AS ps,
             list_sum(list_transform(list_zip(uv, nv), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) AS ns
      FROM used LEFT JOIN neg ON neg.event_id = used.event_id)
SELECT avg(greatest(ns - ps, 0) + ln(1 + exp(-abs(ns - ps)))) AS loss, count(*) AS pairs FROM s
