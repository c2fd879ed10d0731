-- The sellers under each priority setting. An empty cohort has one row of nulls.
-- uses: latest_seller_snapshot, actions_and_priorities
WITH advised AS (
    SELECT s.*, recommended_action, intervention_priority
    FROM latest_seller_snapshot s
    JOIN actions_and_priorities USING (seller_id, order_month)
)
SELECT *
FROM (SELECT unnest(['All', 'High', 'Medium', 'Low']) AS priority_filter)
LEFT JOIN advised ON priority_filter IN ('All', intervention_priority)
