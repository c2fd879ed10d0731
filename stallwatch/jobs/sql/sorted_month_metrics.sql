-- uses: seller_month_metrics
SELECT
    * REPLACE (
        nullif(seller_state, '') AS seller_state,
        nullif(seller_city, '') AS seller_city,
        nullif(primary_category, '') AS primary_category
    ),
    row_number() OVER (ORDER BY seller_id, order_month) AS row_position
FROM seller_month_metrics
