-- uses: seller_month_sales
WITH logs AS (
    SELECT
        seller_id,
        order_month,
        ln(CASE WHEN gmv > -1 THEN 1 + gmv END) AS log_gmv,
        ln(1 + order_count) AS log_order_count
    FROM seller_month_sales
)
SELECT
    seller_id,
    order_month,
    row_number() OVER history AS merchant_age_months,
    log_gmv,
    lag(log_gmv) OVER history AS prev_log_gmv,
    least(2, greatest(-2, coalesce(log_gmv - prev_log_gmv, 0))) AS gmv_momentum,
    log_order_count,
    lag(log_order_count) OVER history AS prev_log_order_count,
    least(2, greatest(-2, coalesce(log_order_count - prev_log_order_count, 0))) AS order_momentum
FROM logs
WINDOW history AS (PARTITION BY seller_id ORDER BY order_month)
