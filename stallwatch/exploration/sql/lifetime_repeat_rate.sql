-- uses: repeat_buyers
SELECT
    seller_id,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (repeat_buyers.order_count IS NOT NULL) AS repeat_orders,
    repeat_orders / total_orders AS repeat_rate
FROM order_items
JOIN market_orders USING (order_id)
LEFT JOIN buyer_accounts USING (customer_id)
LEFT JOIN repeat_buyers USING (seller_id, customer_unique_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
