WITH means AS (
    SELECT
        order_id,
        avg(review_score) FILTER (NOT isnan(review_score)) AS mean_score,
        count(DISTINCT review_id) AS review_count
    FROM order_reviews
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id,
    CASE WHEN mean_score IS NOT NULL THEN least(5, greatest(1, mean_score)) END AS review_score,
    review_count,
    (mean_score >= 4)::DOUBLE AS good_review,
    (mean_score <= 2)::DOUBLE AS bad_review
FROM means
