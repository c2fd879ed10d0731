-- uses: seller_month_scores, actions_and_priorities, latest_seller_snapshot
WITH settings AS (
    SELECT s.*, intervention_priority, lifetime_gmv, unnest(range(8))::INTEGER AS filters_on
    FROM seller_month_scores s
    JOIN actions_and_priorities USING (seller_id, order_month)
    JOIN (SELECT seller_id, lifetime_gmv FROM latest_seller_snapshot) USING (seller_id)
),
shown AS (
    SELECT * REPLACE (
        if(filters_on & 4 > 0, order_month_str, 'All') AS order_month_str,
        if(filters_on & 2 > 0, seller_state, 'All') AS seller_state,
        if(filters_on & 1 > 0, primary_category, 'All') AS primary_category
    )
    FROM settings
),
latest AS (
    SELECT *
    FROM shown
    QUALIFY order_month = max(order_month) OVER (
        PARTITION BY filters_on, order_month_str, seller_state, primary_category, seller_id
    )
)
SELECT
    filters_on,
    order_month_str,
    seller_state,
    primary_category,
    count(*) AS active_sellers,
    count(*) FILTER (health_band = 'At-Risk') AS at_risk_sellers,
    median(health_score) AS median_health,
    sum(if(intervention_priority = 'Low', 0, lifetime_gmv)::DECIMAL(28, 2))::DOUBLE AS gmv_at_risk
FROM latest
GROUP BY ALL
