-- uses: cohort_members
SELECT
    priority_filter,
    unnest(['Fulfillment', 'Satisfaction', 'Retention', 'Growth']) AS component,
    unnest([
        coalesce(avg(fulfillment_score), 0),
        coalesce(avg(satisfaction_score), 0),
        coalesce(avg(retention_score), 0),
        coalesce(avg(growth_score), 0)
    ]) AS avg_score
FROM cohort_members
GROUP BY priority_filter
