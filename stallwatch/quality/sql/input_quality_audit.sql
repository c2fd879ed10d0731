-- uses: order_times
WITH verdicts (check_name, failed) AS (
    SELECT 'line_without_order', (order_id IN (SELECT order_id FROM market_orders)) IS NOT TRUE
    FROM order_items
    UNION ALL
    SELECT 'line_without_seller', (seller_id IN (SELECT seller_id FROM sellers)) IS NOT TRUE
    FROM order_items
    UNION ALL
    SELECT 'line_without_product', (product_id IN (SELECT product_id FROM products)) IS NOT TRUE
    FROM order_items
    UNION ALL
    SELECT 'line_without_price', price IS NULL
    FROM order_items
    UNION ALL
    SELECT 'line_repeated', row_number() OVER (PARTITION BY whole_row) > 1
    FROM order_items whole_row
    UNION ALL
    SELECT 'review_without_order', (order_id IN (SELECT order_id FROM market_orders)) IS NOT TRUE
    FROM order_reviews
    UNION ALL
    SELECT 'review_repeated', row_number() OVER (PARTITION BY whole_row) > 1
    FROM order_reviews whole_row
    UNION ALL
    SELECT 'review_bad_score', review_score IS NULL OR review_score NOT BETWEEN 1 AND 5
    FROM order_reviews
    UNION ALL
    SELECT 'order_without_lines', (order_id IN (SELECT order_id FROM order_items)) IS NOT TRUE
    FROM market_orders
    UNION ALL
    SELECT
        'order_without_account',
        (customer_id IN (SELECT customer_id FROM buyer_accounts)) IS NOT TRUE
    FROM market_orders
    UNION ALL
    SELECT 'order_without_purchase_time', order_purchase_timestamp IS NULL
    FROM order_times
    UNION ALL
    SELECT
        'delivered_without_time',
        order_status = 'delivered' AND t.order_delivered_customer_date IS NULL
    FROM market_orders
    JOIN order_times t USING (order_id)
    UNION ALL
    SELECT 'delivered_before_purchase', order_delivered_customer_date < order_purchase_timestamp
    FROM order_times
    UNION ALL
    SELECT
        'product_untranslated',
        product_category_name IS NOT NULL AND product_category_name_english IS NULL
    FROM products
    LEFT JOIN category_translation USING (product_category_name)
)
SELECT check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM verdicts
GROUP BY ALL
