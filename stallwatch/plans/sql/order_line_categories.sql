SELECT
    order_id,
    order_item_id,
    seller_id,
    product_id,
    product_category_name,
    coalesce(product_category_name_english, product_category_name) AS category
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
