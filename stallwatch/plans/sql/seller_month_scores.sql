-- uses: seller_month_metrics, metric_zscores, percentile_scores, health_drop_drivers
SELECT *
FROM seller_month_metrics
JOIN metric_zscores USING (seller_id, order_month)
JOIN percentile_scores USING (seller_id, order_month)
JOIN health_drop_drivers USING (seller_id, order_month)
