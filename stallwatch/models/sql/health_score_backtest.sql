-- uses: point_in_time_scores, seller_month_metrics
WITH followed AS (
    SELECT
        s.seller_id,
        s.order_month,
        s.health_band,
        s.health_score,
        own.gmv::DECIMAL(28, 2) AS gmv,
        count(later.seller_id) = 0 AS has_lapsed,
        coalesce(sum(later.gmv::DECIMAL(28, 2)), 0) AS next_gmv
    FROM point_in_time_scores s
    JOIN seller_month_metrics own USING (seller_id, order_month)
    LEFT JOIN seller_month_metrics later
        ON later.seller_id = s.seller_id
        AND date_diff('month', s.order_month, later.order_month) BETWEEN 1 AND 3
    WHERE s.order_month + INTERVAL 4 MONTH <= (SELECT max(order_month) FROM point_in_time_scores)
    GROUP BY ALL
),
members AS (
    SELECT * FROM followed
    UNION ALL
    SELECT * REPLACE ('All' AS health_band) FROM followed
),
contests AS (
    SELECT order_month, health_band, avg(sign(stayed.health_score - gone.health_score) + 1) / 2 AS auc
    FROM members gone
    JOIN members stayed USING (order_month, health_band)
    WHERE gone.has_lapsed AND NOT stayed.has_lapsed
    GROUP BY ALL
)
SELECT
    order_month,
    health_band,
    count(*) AS sellers,
    count(*) FILTER (WHERE has_lapsed) AS lapsed,
    avg(has_lapsed::INTEGER) AS lapse_rate,
    sum(members.gmv)::DOUBLE AS gmv,
    sum(members.next_gmv)::DOUBLE AS next_gmv,
    if(sum(members.gmv) > 0, sum(members.next_gmv) / sum(members.gmv) / 3, NULL) AS gmv_retention,
    any_value(contests.auc) AS auc
FROM members
LEFT JOIN contests USING (order_month, health_band)
GROUP BY order_month, health_band
