-- uses: seller_month_sales
SELECT
    primary_category,
    count(*) AS seller_months,
    (row_number() OVER (ORDER BY count(*) DESC, primary_category))::INTEGER AS category_rank,
    if(category_rank <= 10, primary_category, 'Other') AS category_group
FROM seller_month_sales
WHERE order_count >= 3
GROUP BY primary_category
