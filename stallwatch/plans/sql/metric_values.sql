-- The scored metrics in long form, each with its direction and its weights.
-- uses: seller_month_metrics
SELECT
    seller_id,
    order_month,
    metric,
    CASE WHEN isfinite(value) THEN value END AS value,
    direction,
    component,
    weight::DOUBLE AS weight,
    component_weight::DOUBLE AS component_weight
FROM seller_month_metrics
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (
        delivered_rate, on_time_rate, avg_late_days, avg_review_score,
        good_review_rate, repeat_order_rate, gmv_momentum, order_momentum
    )
)
JOIN (
    VALUES
        ('delivered_rate', 1, 'fulfillment', 0.35, 0.3),
        ('on_time_rate', 1, 'fulfillment', 0.35, 0.3),
        ('avg_late_days', -1, 'fulfillment', 0.30, 0.3),
        ('avg_review_score', 1, 'satisfaction', 0.60, 0.3),
        ('good_review_rate', 1, 'satisfaction', 0.40, 0.3),
        ('repeat_order_rate', 1, 'retention', 1.00, 0.2),
        ('gmv_momentum', 1, 'growth', 0.70, 0.2),
        ('order_momentum', 1, 'growth', 0.30, 0.2)
) AS scorecard (metric, direction, component, weight, component_weight) USING (metric)
