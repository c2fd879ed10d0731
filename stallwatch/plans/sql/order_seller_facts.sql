-- uses: order_seller_rollup, order_times, delivery_measures, order_review_rollup
-- uses: repeat_order_sequence
SELECT
    r.*,
    o.customer_id,
    o.order_status,
    t.* EXCLUDE (order_id, order_month, order_month_str, unparsed_times),
    review_score,
    review_count,
    a.customer_unique_id,
    customer_state,
    seller_city,
    seller_state,
    order_month,
    d.* EXCLUDE (order_id),
    good_review,
    bad_review,
    customer_seller_order_number,
    is_repeat_order
FROM order_seller_rollup r
JOIN repeat_order_sequence USING (order_id, seller_id)
JOIN market_orders o USING (order_id)
JOIN order_times t USING (order_id)
JOIN delivery_measures d USING (order_id)
LEFT JOIN order_review_rollup USING (order_id)
LEFT JOIN buyer_accounts a USING (customer_id)
LEFT JOIN sellers USING (seller_id)
