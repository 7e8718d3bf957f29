-- @include _collection.sql
CREATE OR REPLACE TEMP VIEW _vec AS
SELECT user_id, 'item_' || item_id AS item_id, 0 AS src, rank AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM _scores) WHERE rank <= 100;
CREATE OR REPLACE TEMP VIEW _cf_cut AS
WITH e AS (SELECT user_id, unnest(items[1:100]) AS item_id, unnest(range(1, len(items[1:100]) + 1)) AS pos
           FROM cf_lists WHERE items IS NOT NULL)
SELECT user_id, item_id, 1 AS src, pos FROM e WHERE item_id IS NOT NULL;
CREATE OR REPLACE TEMP VIEW _cf_nonnull AS
WITH l AS (SELECT user_id, list_filter(items, lambda x: x IS NOT NULL) AS items FROM cf_lists WHERE items IS NOT NULL),
e AS (SELECT user_id, unnest(items[1:100]) AS item_id, unnest(range(1, len(items[1:100]) + 1)) AS pos FROM l)
SELECT user_id, item_id, 1 AS src, pos FROM e;
CREATE OR REPLACE TEMP MACRO merged(cf) AS TABLE
SELECT user_id, item_id, src, rank FROM (
  SELECT user_id, item_id, src, row_number() OVER (PARTITION BY user_id ORDER BY src, pos) AS rank FROM (
    SELECT user_id, item_id, arg_min(src, src * 1000000 + pos) AS src, arg_min(pos, src * 1000000 + pos) AS pos FROM (
      SELECT * FROM _vec UNION ALL SELECT * FROM query_table(cf)) GROUP BY user_id, item_id)) WHERE rank <= 100;
