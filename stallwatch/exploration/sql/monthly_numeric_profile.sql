-- uses: exploratory_scores
WITH observed AS (
    SELECT variable, value
    FROM exploratory_scores
    UNPIVOT (
        value FOR variable IN (
            gmv, avg_delay, avg_review, order_count, repeat_rate, good_review_rate, health_score
        )
    )
)
SELECT
    variable,
    count(value) AS value_count,
    if(abs(avg(value)) <= 1e-12, 0, avg(value)) AS mean_value,
    stddev_samp(value) AS std_dev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.50) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM unnest([
    'gmv', 'avg_delay', 'avg_review', 'order_count', 'repeat_rate', 'good_review_rate',
    'health_score'
]) AS v (variable)
LEFT JOIN observed USING (variable)
GROUP BY variable
