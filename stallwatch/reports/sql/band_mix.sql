-- uses: seller_month_scores
SELECT
    order_month_str,
    health_band,
    count(*) AS sellers,
    count(*) / sum(count(*)) OVER (PARTITION BY order_month_str) AS share
FROM seller_month_scores
GROUP BY order_month_str, health_band
