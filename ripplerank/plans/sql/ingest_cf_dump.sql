-- cf_recommendations:<user> JSON arrays as ranked rows of their string elements.
WITH d AS (SELECT substr(store_key, 20) AS user_id, store_value AS v FROM store_dump
           WHERE starts_with(store_key, 'cf_recommendations:')),
a AS (SELECT user_id, CAST(v AS JSON) AS j FROM d WHERE json_valid(v) AND json_type(v) = 'ARRAY'),
e AS (SELECT user_id, unnest(range(json_array_length(j)::BIGINT)) AS i, j FROM a)
SELECT user_id, json_extract_string(j, '$[' || i || ']') AS item_id, (i + 1)::INTEGER AS cf_rank
FROM e WHERE json_type(j, '$[' || i || ']') = 'VARCHAR'
