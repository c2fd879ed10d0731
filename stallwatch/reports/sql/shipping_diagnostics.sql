-- uses: order_seller_facts
WITH legs AS (
    SELECT
        *,
        epoch(order_approved_at - order_purchase_timestamp) / 86400 AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) / 86400 AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400 AS transit,
        order_delivered_carrier_date > (
            SELECT max(shipping_limit_date)
            FROM order_items i
            WHERE i.order_id = f.order_id AND i.seller_id = f.seller_id
        ) AS missed
    FROM order_seller_facts f
    WHERE is_delivered
),
routes AS (
    SELECT seller_state, customer_state, order_month, median(transit) AS usual
    FROM legs
    WHERE transit >= 0
    GROUP BY ALL
)
SELECT
    seller_id,
    order_month,
    count(*) AS delivered_orders,
    count(*) FILTER (WHERE missed) AS missed_handovers,
    count(*) FILTER (WHERE late_days > 0) AS late_orders,
    count(*) FILTER (WHERE late_days > 0 AND missed) AS seller_late,
    count(*) FILTER (WHERE late_days > 0 AND NOT missed) AS carrier_late,
    count(*) FILTER (WHERE late_days > 0 AND missed IS NULL) AS unexplained_late,
    avg(approval) FILTER (WHERE approval >= 0) AS avg_approval_days,
    avg(handling) FILTER (WHERE handling >= 0) AS avg_handling_days,
    avg(transit) FILTER (WHERE transit >= 0) AS avg_transit_days,
    avg(transit - usual) FILTER (WHERE transit >= 0) AS avg_excess_days
FROM legs
LEFT JOIN routes USING (seller_state, customer_state, order_month)
GROUP BY seller_id, order_month
