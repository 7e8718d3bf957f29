-- First 100 entries of each CF list, nulls dropped, 1-based positions.
WITH e AS (SELECT user_id, unnest(items[1:100]) AS item_id, unnest(range(1, len(items[1:100]) + 1)) AS cf_rank
           FROM cf_lists WHERE items IS NOT NULL)
SELECT user_id, item_id, cf_rank::INTEGER AS cf_rank FROM e WHERE item_id IS NOT NULL
