-- uses: order_times
SELECT
    order_id,
    coalesce(o.order_status = 'delivered', false)
        AND t.order_delivered_customer_date IS NOT NULL AS is_delivered,
    date_diff('second', t.order_purchase_timestamp, t.order_delivered_customer_date) / 86400
        AS delivery_days,
    date_diff('second', t.order_estimated_delivery_date, t.order_delivered_customer_date) / 86400
        AS delay_days,
    CASE WHEN delay_days IS NOT NULL THEN least(60, greatest(-30, delay_days)) END
        AS delay_days_clipped,
    CASE WHEN delay_days IS NOT NULL THEN greatest(0, delay_days) END AS late_days,
    CASE WHEN is_delivered THEN coalesce(delay_days <= 0, false)::DOUBLE END AS on_time_delivery
FROM market_orders o
JOIN order_times t USING (order_id)
