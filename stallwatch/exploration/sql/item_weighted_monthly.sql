-- uses: item_review_rows
SELECT
    seller_id,
    order_month_str,
    coalesce(sum(price), 0)::DOUBLE AS gmv,
    avg(delivery_delay::DOUBLE) AS avg_delay,
    avg(review_score) AS avg_review,
    count(DISTINCT order_id) AS order_count,
    avg(good_review::DOUBLE) AS good_review_rate
FROM item_review_rows
WHERE seller_id IS NOT NULL AND order_month_str IS NOT NULL
GROUP BY seller_id, order_month_str
