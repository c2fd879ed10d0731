-- uses: seller_month_scores
SELECT
    order_month_str,
    avg(health_score) AS avg_health,
    median(health_score) AS median_health,
    sum(gmv::DECIMAL(28, 2))::DOUBLE AS gmv,
    sum(order_count)::BIGINT AS orders,
    count(DISTINCT seller_id) AS active_merchants,
    count(*) FILTER (health_band = 'At-Risk') AS at_risk_merchants,
    avg(avg_review_score) AS avg_review_score,
    avg(on_time_rate) AS on_time_rate
FROM seller_month_scores
GROUP BY ALL
