-- uses: seller_month_scores
SELECT
    earlier.health_band AS from_band,
    later.health_band AS to_band,
    later.health_drop_driver,
    count(*) AS moves,
    count(DISTINCT later.seller_id) AS sellers,
    sum(later.gmv::DECIMAL(28, 2))::DOUBLE AS gmv,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.health_band) AS share
FROM seller_month_scores earlier
JOIN seller_month_scores later
    ON later.seller_id = earlier.seller_id
    AND later.merchant_age_months = earlier.merchant_age_months + 1
GROUP BY earlier.health_band, later.health_band, later.health_drop_driver
