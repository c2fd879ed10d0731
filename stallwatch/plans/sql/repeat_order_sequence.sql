-- uses: order_times
SELECT
    order_id,
    seller_id,
    customer_unique_id,
    t.order_purchase_timestamp,
    CASE WHEN customer_unique_id IS NOT NULL THEN row_number() OVER history END
        AS customer_seller_order_number,
    customer_unique_id IS NOT NULL AND row_number() OVER history > 1 AS is_repeat_order
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN market_orders USING (order_id)
JOIN order_times t USING (order_id)
LEFT JOIN buyer_accounts USING (customer_id)
WHERE t.order_purchase_timestamp IS NOT NULL
WINDOW history AS (
    PARTITION BY seller_id, customer_unique_id ORDER BY t.order_purchase_timestamp, order_id
)
