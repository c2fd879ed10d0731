-- uses: metric_values, metric_scaling_stats
WITH scaled AS (
    SELECT
        *,
        if(std_dev = 0, 0, direction * (coalesce(value, fill_value) - mean_value) / std_dev) AS z
    FROM metric_values
    JOIN metric_scaling_stats USING (metric)
)
SELECT
    seller_id,
    order_month,
    max(z) FILTER (metric = 'delivered_rate') AS delivered_rate_z,
    max(z) FILTER (metric = 'on_time_rate') AS on_time_rate_z,
    max(z) FILTER (metric = 'avg_late_days') AS avg_late_days_z,
    max(z) FILTER (metric = 'avg_review_score') AS avg_review_score_z,
    max(z) FILTER (metric = 'good_review_rate') AS good_review_rate_z,
    max(z) FILTER (metric = 'repeat_order_rate') AS repeat_order_rate_z,
    max(z) FILTER (metric = 'gmv_momentum') AS gmv_momentum_z,
    max(z) FILTER (metric = 'order_momentum') AS order_momentum_z,
    sum(weight * z) FILTER (component = 'fulfillment') AS fulfillment_z,
    sum(weight * z) FILTER (component = 'satisfaction') AS satisfaction_z,
    sum(weight * z) FILTER (component = 'retention') AS retention_z,
    sum(weight * z) FILTER (component = 'growth') AS growth_z,
    sum(component_weight * weight * z) AS health_z
FROM scaled
GROUP BY ALL
