-- uses: composite_ranks
WITH changes AS (
    SELECT
        *,
        (points - lag(points) OVER (PARTITION BY seller_id, composite ORDER BY order_month))
            / pool_size AS delta,
        list_position(['fulfillment', 'satisfaction', 'retention', 'growth'], composite) AS place
    FROM composite_ranks
)
SELECT
    seller_id,
    order_month,
    max(delta) FILTER (composite = 'fulfillment') AS fulfillment_score_delta,
    max(delta) FILTER (composite = 'satisfaction') AS satisfaction_score_delta,
    max(delta) FILTER (composite = 'retention') AS retention_score_delta,
    max(delta) FILTER (composite = 'growth') AS growth_score_delta,
    max(delta) FILTER (composite = 'health') AS health_score_delta,
    CASE
        WHEN health_score_delta < 0
        THEN first(composite ORDER BY delta, place) FILTER (composite <> 'health')
        ELSE 'no_decline'
    END AS health_drop_driver,
    first(composite ORDER BY points, place) FILTER (composite <> 'health') AS dominant_issue
FROM changes
GROUP BY seller_id, order_month
