-- uses: metric_values
WITH filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY as_of, metric), 0) AS used
    FROM metric_values
    JOIN (SELECT DISTINCT order_month AS as_of FROM metric_values) ON order_month <= as_of
),
scaled AS (
    SELECT
        *,
        CASE
            WHEN min(used) OVER pool = max(used) OVER pool THEN 0
            ELSE direction * (used - avg(used) OVER pool) / stddev_pop(used) OVER pool
        END AS z
    FROM filled
    WINDOW pool AS (PARTITION BY as_of, metric)
),
health AS (
    SELECT as_of, seller_id, order_month, sum(component_weight * weight * z) AS health_z
    FROM scaled
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY as_of) AS pool_size,
        count(*) OVER (PARTITION BY as_of, round(health_z, 9) + 0) AS ties,
        rank() OVER (PARTITION BY as_of ORDER BY round(health_z, 9) + 0) AS first_rank
    FROM health
)
SELECT
    seller_id,
    order_month,
    pool_size,
    health_z,
    if(ties = pool_size, 50, 100 * (first_rank + (ties - 1) / 2) / pool_size) AS health_score,
    CASE
        WHEN health_score <= 25 THEN 'At-Risk'
        WHEN health_score <= 50 THEN 'Watch'
        WHEN health_score <= 75 THEN 'Healthy'
        ELSE 'Strong'
    END AS health_band
FROM ranked
WHERE as_of = order_month
