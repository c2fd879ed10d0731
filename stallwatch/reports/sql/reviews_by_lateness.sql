-- uses: order_seller_facts
SELECT
    least(60, ceil(late_days))::INTEGER AS days_late,
    count(*) AS order_count,
    count(review_score) AS reviewed_count,
    avg(review_score) AS avg_review_score,
    avg(good_review) AS good_review_rate,
    avg(bad_review) AS bad_review_rate
FROM order_seller_facts
WHERE late_days IS NOT NULL
GROUP BY ALL
