-- Each composite's score in long form, as the exact fraction points / pool_size.
-- uses: metric_zscores
WITH keyed AS (
    SELECT seller_id, order_month, replace(name, '_z', '') AS composite, round(z, 9) + 0 AS z
    FROM metric_zscores
    UNPIVOT (z FOR name IN (fulfillment_z, satisfaction_z, retention_z, growth_z, health_z))
)
SELECT
    seller_id,
    order_month,
    composite,
    count(*) OVER (PARTITION BY composite) AS pool_size,
    count(*) OVER (PARTITION BY composite, z) AS ties,
    rank() OVER (PARTITION BY composite ORDER BY z) + (ties - 1) / 2 AS mean_rank,
    if(ties = pool_size, 50 * pool_size, 100 * mean_rank) AS points
FROM keyed
