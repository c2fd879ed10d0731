-- uses: seller_month_scores
SELECT
    order_month_str,
    health_drop_driver,
    count(*) AS sellers,
    sum(gmv::DECIMAL(28, 2))::DOUBLE AS gmv,
    avg(fulfillment_score) AS fulfillment_score,
    avg(satisfaction_score) AS satisfaction_score,
    avg(retention_score) AS retention_score,
    avg(growth_score) AS growth_score,
    avg(health_score) AS health_score,
    avg(-health_score_delta) FILTER (health_score_delta < 0) AS avg_health_drop
FROM seller_month_scores
GROUP BY ALL
