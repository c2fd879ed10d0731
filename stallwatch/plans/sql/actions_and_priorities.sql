-- uses: percentile_scores, health_drop_drivers
SELECT
    seller_id,
    order_month,
    health_score,
    health_score_delta,
    dominant_issue,
    CASE
        WHEN health_score >= 75 THEN 'nurture'
        WHEN dominant_issue = 'fulfillment' THEN 'shipping help'
        WHEN dominant_issue = 'satisfaction' THEN 'quality audit'
        WHEN dominant_issue = 'retention' THEN 'win-back tools'
        ELSE 'demand support'
    END AS recommended_action,
    CASE
        WHEN health_score < 25 OR health_score_delta <= -20 THEN 'High'
        WHEN health_score < 50 OR health_score_delta <= -10 THEN 'Medium'
        ELSE 'Low'
    END AS intervention_priority
FROM percentile_scores
JOIN health_drop_drivers USING (seller_id, order_month)
