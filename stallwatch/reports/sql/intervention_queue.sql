-- uses: cohort_members
SELECT
    priority_filter,
    (row_number() OVER queue)::INTEGER AS queue_rank,
    seller_id,
    intervention_priority,
    health_score,
    dominant_issue,
    if(lifetime_gmv = 0, gmv, lifetime_gmv) AS shown_gmv,
    recommended_action,
    count(*) OVER (PARTITION BY priority_filter) AS cohort_size
FROM cohort_members
WHERE seller_id IS NOT NULL
WINDOW queue AS (
    PARTITION BY priority_filter
    ORDER BY
        list_position(['High', 'Medium', 'Low'], intervention_priority), health_score, seller_id
)
QUALIFY queue_rank <= 30
