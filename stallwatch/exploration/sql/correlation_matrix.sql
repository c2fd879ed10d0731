-- uses: exploratory_scores
WITH observed AS (
    SELECT seller_id, order_month_str, variable, value
    FROM exploratory_scores
    UNPIVOT (value FOR variable IN (health_score, avg_delay, avg_review, good_review_rate, gmv))
),
paired AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.value AS x, b.value AS y
    FROM observed a
    JOIN observed b USING (seller_id, order_month_str)
),
variables AS (
    SELECT
        ['health_score', 'avg_delay', 'avg_review', 'good_review_rate', 'gmv'] AS listed,
        unnest(listed) AS variable_a
)
SELECT
    variable_a,
    variable_b,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT variable_a, unnest(listed) AS variable_b FROM variables)
LEFT JOIN paired USING (variable_a, variable_b)
GROUP BY variable_a, variable_b
