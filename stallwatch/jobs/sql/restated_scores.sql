-- uses: metric_values, percentile_scores
WITH filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY metric), 0) AS used
    FROM metric_values
    WHERE order_month < (SELECT max(order_month) FROM metric_values)
),
scaled AS (
    SELECT
        *,
        CASE
            WHEN min(used) OVER pool = max(used) OVER pool THEN 0
            ELSE direction * (used - avg(used) OVER pool) / stddev_pop(used) OVER pool
        END AS z
    FROM filled
    WINDOW pool AS (PARTITION BY metric)
),
health AS (
    SELECT seller_id, order_month, round(sum(component_weight * weight * z), 9) + 0 AS z
    FROM scaled
    GROUP BY seller_id, order_month
),
earlier AS (
    SELECT
        seller_id,
        order_month,
        count(*) OVER () AS pool_size,
        count(*) OVER (PARTITION BY z) AS ties,
        if(ties = pool_size, 50, 100 * (rank() OVER (ORDER BY z) + (ties - 1) / 2) / pool_size)
            AS previous_score
    FROM health
)
SELECT
    seller_id,
    order_month,
    health_score,
    health_band,
    previous_score,
    CASE
        WHEN previous_score <= 25 THEN 'At-Risk'
        WHEN previous_score <= 50 THEN 'Watch'
        WHEN previous_score <= 75 THEN 'Healthy'
        WHEN previous_score > 75 THEN 'Strong'
    END AS previous_band,
    CASE previous_band = health_band
        WHEN true THEN 'band_kept'
        WHEN false THEN 'band_changed'
        ELSE 'inserted'
    END AS change
FROM percentile_scores
LEFT JOIN earlier USING (seller_id, order_month)
