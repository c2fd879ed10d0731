-- uses: order_seller_facts
SELECT
    seller_id,
    order_month,
    count(*) AS reviewed_orders,
    avg(review_score) AS avg_review_score,
    avg(good_review) AS good_review_rate,
    avg(bad_review) AS bad_review_rate
FROM order_seller_facts
WHERE review_score IS NOT NULL
GROUP BY ALL
