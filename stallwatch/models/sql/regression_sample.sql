-- uses: seller_month_scores, top_category_groups
SELECT
    seller_id,
    order_month_str AS month,
    category_group,
    order_count,
    health_score,
    avg_late_days,
    avg_review_score,
    repeat_order_rate,
    gmv_momentum,
    log_gmv,
    log_order_count
FROM seller_month_scores
JOIN top_category_groups USING (primary_category)
WHERE order_count >= 3 AND avg_review_score IS NOT NULL AND log_gmv IS NOT NULL
