-- uses: exploratory_scores
SELECT
    side,
    (row_number() OVER ranking)::INTEGER AS position,
    seller_id,
    order_month_str,
    health_score,
    gmv,
    avg_delay,
    avg_review,
    good_review_rate,
    order_count
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign FROM exploratory_scores)
WINDOW ranking AS (
    PARTITION BY side ORDER BY sign * round(health_score, 9) NULLS LAST, seller_id, order_month_str
)
QUALIFY row_number() OVER ranking <= 5
