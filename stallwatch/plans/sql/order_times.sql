-- A text is a time only if parsing and printing it gives the same text back.
WITH parsed AS (
    SELECT
        order_id,
        [
            order_purchase_timestamp,
            order_approved_at,
            order_delivered_carrier_date,
            order_delivered_customer_date,
            order_estimated_delivery_date
        ] AS texts,
        [
            CASE
                WHEN strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = t
                    AND length(t) = 19 AND t >= '0001'
                THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
            END
            FOR t IN texts
        ] AS times
    FROM market_orders
)
SELECT
    order_id,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date,
    times[5] AS order_estimated_delivery_date,
    date_trunc('month', times[1])::DATE AS order_month,
    strftime(times[1], '%Y-%m') AS order_month_str,
    (list_count(texts) - list_count(times))::INTEGER AS unparsed_times
FROM parsed
