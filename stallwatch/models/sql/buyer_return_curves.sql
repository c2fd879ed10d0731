-- uses: order_seller_facts
WITH pairs AS (
    SELECT
        CASE on_time_delivery WHEN 1 THEN 'on_time' WHEN 0 THEN 'late' ELSE 'undelivered' END
            AS delivery,
        CASE
            WHEN review_score IS NULL THEN 'none'
            WHEN review_score >= 4 THEN 'good'
            WHEN review_score <= 2 THEN 'bad'
            ELSE 'neutral'
        END AS review,
        order_purchase_timestamp AS began,
        (
            SELECT min(later.order_purchase_timestamp)
            FROM order_seller_facts later
            WHERE later.seller_id = f.seller_id
                AND later.customer_unique_id = f.customer_unique_id
                AND later.order_purchase_timestamp > f.order_purchase_timestamp
        ) AS came_back,
        (SELECT max(order_purchase_timestamp) FROM order_seller_facts) AS ended
    FROM order_seller_facts f
    WHERE customer_seller_order_number = 1
),
days AS (
    SELECT
        delivery,
        review,
        ceil(date_diff('second', began, coalesce(came_back, ended)) / 86400)::INTEGER AS day,
        count(came_back) AS returned,
        count(*) - count(came_back) AS censored
    FROM pairs
    GROUP BY ALL
),
risks AS (
    SELECT
        delivery,
        review,
        day,
        (sum(returned + censored) OVER (PARTITION BY delivery, review ORDER BY day DESC))::BIGINT
            AS at_risk,
        returned,
        censored
    FROM days
)
SELECT
    *,
    1 - product(1 - returned / at_risk) OVER (PARTITION BY delivery, review ORDER BY day)
        AS return_probability
FROM risks
