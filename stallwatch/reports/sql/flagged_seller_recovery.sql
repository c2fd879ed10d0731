-- uses: seller_month_scores, actions_and_priorities
WITH flags AS (
    SELECT s.*, intervention_priority, unnest([1, 2, 3]) AS horizon
    FROM seller_month_scores s
    JOIN actions_and_priorities USING (seller_id, order_month)
    WHERE intervention_priority <> 'Low'
)
SELECT
    intervention_priority,
    f.dominant_issue,
    horizon,
    count(*) AS flagged,
    count(later.seller_id) AS followed,
    avg(f.health_score) FILTER (later.seller_id IS NOT NULL) AS health_before,
    avg(later.health_score) AS health_after,
    avg(f.avg_review_score) FILTER (later.avg_review_score IS NOT NULL) AS review_before,
    avg(later.avg_review_score) FILTER (f.avg_review_score IS NOT NULL) AS review_after,
    avg(f.repeat_order_rate) FILTER (later.seller_id IS NOT NULL) AS repeat_before,
    avg(later.repeat_order_rate) AS repeat_after,
    avg(f.gmv_momentum) FILTER (later.seller_id IS NOT NULL) AS momentum_before,
    avg(later.gmv_momentum) AS momentum_after
FROM flags f
LEFT JOIN seller_month_scores later
    ON later.seller_id = f.seller_id
    AND later.merchant_age_months = f.merchant_age_months + horizon
GROUP BY ALL
