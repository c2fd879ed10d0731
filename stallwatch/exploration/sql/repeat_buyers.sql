SELECT seller_id, customer_unique_id, count(DISTINCT order_id) AS order_count
FROM order_items
JOIN market_orders USING (order_id)
JOIN buyer_accounts USING (customer_id)
WHERE seller_id IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY ALL
HAVING order_count > 1
