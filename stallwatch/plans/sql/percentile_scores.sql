-- uses: composite_ranks
SELECT
    seller_id,
    order_month,
    max(points / pool_size) FILTER (composite = 'fulfillment') AS fulfillment_score,
    max(points / pool_size) FILTER (composite = 'satisfaction') AS satisfaction_score,
    max(points / pool_size) FILTER (composite = 'retention') AS retention_score,
    max(points / pool_size) FILTER (composite = 'growth') AS growth_score,
    max(points / pool_size) FILTER (composite = 'health') AS health_score,
    CASE
        WHEN health_score <= 25 THEN 'At-Risk'
        WHEN health_score <= 50 THEN 'Watch'
        WHEN health_score <= 75 THEN 'Healthy'
        ELSE 'Strong'
    END AS health_band
FROM composite_ranks
GROUP BY seller_id, order_month
