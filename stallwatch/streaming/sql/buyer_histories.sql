-- uses: repeat_order_sequence
SELECT
    seller_id,
    customer_unique_id,
    arg_min(order_id, customer_seller_order_number) AS first_order_id,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    count(*) AS order_count,
    count(*) FILTER (is_repeat_order) AS repeat_orders
FROM repeat_order_sequence
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
