-- uses: order_seller_facts, seller_month_sales, seller_momentum
WITH service AS (
    SELECT
        seller_id,
        order_month,
        avg(is_delivered::DOUBLE) AS delivered_rate,
        avg(on_time_delivery) AS on_time_rate,
        avg(delivery_days) AS avg_delivery_days,
        coalesce(avg(delay_days_clipped), 0) AS avg_delay_days,
        coalesce(avg(late_days), 0) AS avg_late_days,
        avg(review_score) AS avg_review_score,
        coalesce(avg(good_review), 0) AS good_review_rate,
        coalesce(avg(bad_review), 0) AS bad_review_rate,
        avg(is_repeat_order::DOUBLE) AS repeat_order_rate
    FROM order_seller_facts
    GROUP BY ALL
)
SELECT *
FROM seller_month_sales
JOIN service USING (seller_id, order_month)
JOIN seller_momentum USING (seller_id, order_month)
