-- uses: metric_values
WITH filled AS (
    SELECT
        metric,
        value,
        coalesce(median(value) OVER (PARTITION BY metric), 0) AS fill_value,
        coalesce(value, fill_value) AS used
    FROM metric_values
)
SELECT
    metric,
    count(*) AS row_count,
    count(*) - count(value) AS missing_count,
    fill_value,
    avg(used) AS mean_value,
    if(min(used) = max(used), 0, stddev_pop(used)) AS std_dev
FROM filled
GROUP BY metric, fill_value
