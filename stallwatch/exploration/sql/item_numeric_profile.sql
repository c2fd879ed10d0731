-- uses: item_review_rows
WITH observed AS (
    SELECT variable, value
    FROM item_review_rows
    UNPIVOT (value FOR variable IN (raw_delay, delivery_delay, review_score, price, log_price))
)
SELECT
    variable,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_dev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.50) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM unnest(['raw_delay', 'delivery_delay', 'review_score', 'price', 'log_price']) AS v (variable)
LEFT JOIN observed USING (variable)
GROUP BY ALL
