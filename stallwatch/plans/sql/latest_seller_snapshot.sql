-- uses: seller_month_scores
WITH lifetimes AS (
    SELECT
        seller_id,
        max(order_month) AS order_month,
        count(*) AS active_months,
        sum(gmv::DECIMAL(28, 2))::DOUBLE AS lifetime_gmv,
        sum(order_count)::BIGINT AS lifetime_orders,
        avg(health_score) AS avg_health_score,
        lifetime_gmv / active_months AS avg_monthly_gmv,
        ln(CASE WHEN lifetime_gmv > -1 THEN 1 + lifetime_gmv END) AS lifetime_gmv_log
    FROM seller_month_scores
    GROUP BY seller_id
)
SELECT *
FROM seller_month_scores
JOIN lifetimes USING (seller_id, order_month)
