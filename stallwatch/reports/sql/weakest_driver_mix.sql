-- uses: cohort_members
SELECT
    priority_filter,
    dominant_issue,
    count(*) AS sellers,
    count(*) / sum(count(*)) OVER (PARTITION BY priority_filter) AS share
FROM cohort_members
WHERE seller_id IS NOT NULL
GROUP BY priority_filter, dominant_issue
