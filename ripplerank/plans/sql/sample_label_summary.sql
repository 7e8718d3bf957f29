-- @include _labelled.sql
-- Positive rate of matured exposures per exposure category.
SELECT item_category, count(*) AS samples, sum(label)::BIGINT AS positives, sum(label) / count(*) AS positive_rate
FROM labelled WHERE label IS NOT NULL GROUP BY item_category
