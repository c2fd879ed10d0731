-- uses: seller_month_sales
SELECT
    filter_name,
    filter_value,
    (row_number() OVER (PARTITION BY filter_name ORDER BY filter_value))::INTEGER AS position
FROM seller_month_sales
UNPIVOT (filter_value FOR filter_name IN (order_month_str, seller_state, primary_category))
GROUP BY filter_name, filter_value
