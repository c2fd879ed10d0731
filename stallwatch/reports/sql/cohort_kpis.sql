-- uses: cohort_members
SELECT
    priority_filter,
    count(seller_id) AS sellers,
    coalesce(median(health_score), 0) AS median_health,
    sum(if(intervention_priority <> 'Low', lifetime_gmv, 0)::DECIMAL(28, 2))::DOUBLE AS gmv_at_risk,
    count(*) FILTER (intervention_priority = 'High') AS high_priority
FROM cohort_members
GROUP BY priority_filter
