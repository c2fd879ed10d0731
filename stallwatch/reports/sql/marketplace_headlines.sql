-- uses: seller_month_metrics
SELECT
    count(*) AS seller_months,
    count(DISTINCT seller_id) AS sellers,
    count(DISTINCT order_month) AS months,
    coalesce(sum(gmv::DECIMAL(28, 2)), 0)::DOUBLE AS total_gmv,
    avg(repeat_order_rate) AS avg_repeat_order_rate,
    avg((repeat_order_rate > 0)::DOUBLE) AS share_with_repeat
FROM seller_month_metrics
