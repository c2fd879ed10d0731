-- uses: order_seller_facts
SELECT
    i.order_id,
    order_item_id,
    product_id,
    seller_id,
    price,
    CASE
        WHEN i.order_id IS NULL THEN 'no_order_id'
        WHEN seller_id IS NULL THEN 'no_seller_id'
        WHEN o.order_id IS NULL THEN 'unknown_order'
        ELSE 'no_purchase_time'
    END AS reason,
    o.order_purchase_timestamp AS raw_purchase_time
FROM order_items i
ANTI JOIN order_seller_facts USING (order_id, seller_id)
LEFT JOIN market_orders o ON o.order_id = i.order_id
