-- uses: item_weighted_monthly, lifetime_repeat_rate
SELECT
    m.*,
    repeat_rate,
    (avg(avg_delay) OVER () - avg_delay)
        / coalesce(nullif(stddev_pop(avg_delay) OVER (), 0), 1) AS avg_delay_scaled,
    (avg_review - avg(avg_review) OVER ())
        / coalesce(nullif(stddev_pop(avg_review) OVER (), 0), 1) AS avg_review_scaled,
    (good_review_rate - avg(good_review_rate) OVER ())
        / coalesce(nullif(stddev_pop(good_review_rate) OVER (), 0), 1) AS good_review_rate_scaled,
    (gmv - avg(gmv) OVER ()) / coalesce(nullif(stddev_pop(gmv) OVER (), 0), 1) AS gmv_scaled,
    0.4 * good_review_rate_scaled + 0.3 * avg_review_scaled + 0.2 * avg_delay_scaled
        + 0.1 * gmv_scaled AS health_score
FROM item_weighted_monthly m
JOIN lifetime_repeat_rate USING (seller_id)
