-- uses: order_line_categories
WITH totals AS (
    SELECT
        order_id,
        seller_id,
        coalesce(sum(price), 0)::DOUBLE AS gmv,
        coalesce(sum(freight_value), 0)::DOUBLE AS freight_value,
        count(order_item_id) AS item_count,
        count(DISTINCT product_id) AS product_count
    FROM order_items
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT order_id, seller_id, category
    FROM order_line_categories
    WHERE category IS NOT NULL
    GROUP BY order_id, seller_id, category
    QUALIFY row_number() OVER (PARTITION BY order_id, seller_id ORDER BY -count(*), category) = 1
)
SELECT totals.*, coalesce(category, 'Unknown') AS primary_category
FROM totals
LEFT JOIN winners USING (order_id, seller_id)
