-- uses: seller_month_sales
SELECT seller_id, order_month, gmv, item_count, order_count
FROM seller_month_sales
