-- uses: order_times, delivery_measures
SELECT
    order_id,
    order_item_id,
    seller_id,
    customer_unique_id,
    order_month_str,
    price,
    ln(CASE WHEN price > -1 THEN 1 + price::DOUBLE END) AS log_price,
    floor(delay_days)::INTEGER AS raw_delay,
    floor(delay_days_clipped)::INTEGER AS delivery_delay,
    CASE WHEN NOT isnan(r.review_score) THEN least(5, greatest(1, r.review_score)) END
        AS review_score,
    coalesce(r.review_score >= 4 AND NOT isnan(r.review_score), false) AS good_review
FROM order_items
JOIN market_orders USING (order_id)
JOIN order_times USING (order_id)
JOIN delivery_measures USING (order_id)
LEFT JOIN order_reviews r USING (order_id)
LEFT JOIN buyer_accounts USING (customer_id)
