-- uses: order_times, delivery_measures
SELECT DISTINCT order_id, seller_id, order_month, late_days
FROM order_items
JOIN order_times USING (order_id)
JOIN delivery_measures USING (order_id)
WHERE seller_id IS NOT NULL
    AND is_delivered
    AND late_days > 0
    AND order_id IN (SELECT order_id FROM order_reviews WHERE review_score <= 2)
