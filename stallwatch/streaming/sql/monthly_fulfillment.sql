-- uses: seller_month_metrics
SELECT seller_id, order_month, order_count, delivered_rate, on_time_rate, avg_late_days
FROM seller_month_metrics
