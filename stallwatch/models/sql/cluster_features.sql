-- uses: latest_seller_snapshot
WITH features AS (
    SELECT seller_id, feature || '_std' AS feature, if(isfinite(value), value, NULL) AS value
    FROM latest_seller_snapshot
    UNPIVOT INCLUDE NULLS (
        value FOR feature IN (
            health_score, fulfillment_score, satisfaction_score, retention_score, growth_score,
            lifetime_gmv_log, active_months, lifetime_orders,
            avg_late_days, avg_review_score, repeat_order_rate, gmv_momentum
        )
    )
),
filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS used
    FROM features
),
scaled AS (
    SELECT
        seller_id,
        feature,
        CASE
            WHEN min(used) OVER everyone = max(used) OVER everyone THEN 0
            ELSE (used - avg(used) OVER everyone) / stddev_pop(used) OVER everyone
        END AS z
    FROM filled
    WINDOW everyone AS (PARTITION BY feature)
)
SELECT *
FROM scaled
PIVOT (
    max(z) FOR feature IN (
        'health_score_std', 'fulfillment_score_std', 'satisfaction_score_std',
        'retention_score_std', 'growth_score_std',
        'lifetime_gmv_log_std', 'active_months_std', 'lifetime_orders_std',
        'avg_late_days_std', 'avg_review_score_std', 'repeat_order_rate_std', 'gmv_momentum_std'
    )
)
