-- uses: current_advice
SELECT
    seller_id,
    order_month,
    intervention_priority,
    recommended_action,
    health_score,
    lifetime_gmv,
    (1 + row_number() OVER (
        PARTITION BY intervention_priority, recommended_action
        ORDER BY round(lifetime_gmv, 2) DESC, seller_id
    )) // 2 AS pair_number
FROM current_advice
WHERE intervention_priority IN ('High', 'Medium')
    AND order_month + INTERVAL 2 MONTH >= (SELECT max(order_month) FROM current_advice)
