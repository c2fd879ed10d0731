-- uses: order_seller_facts
WITH winners AS (
    SELECT seller_id, order_month, primary_category
    FROM order_seller_facts
    GROUP BY seller_id, order_month, primary_category
    QUALIFY
        row_number() OVER (PARTITION BY seller_id, order_month ORDER BY -count(*), primary_category)
        = 1
)
SELECT
    seller_id,
    order_month,
    strftime(order_month, '%Y-%m') AS order_month_str,
    coalesce(f.seller_state, 'Unknown') AS seller_state,
    coalesce(f.seller_city, 'Unknown') AS seller_city,
    winners.primary_category,
    sum(f.gmv::DECIMAL(28, 2))::DOUBLE AS gmv,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS unique_customers,
    sum(f.item_count)::BIGINT AS item_count,
    sum(f.gmv::DECIMAL(28, 2))::DOUBLE / count(*) AS avg_order_value,
    sum(freight_value::DECIMAL(28, 2))::DOUBLE / count(*) AS avg_freight_value
FROM order_seller_facts f
JOIN winners USING (seller_id, order_month)
GROUP BY ALL
