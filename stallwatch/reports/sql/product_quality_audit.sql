-- uses: order_seller_facts, order_line_categories
WITH counted AS (
    SELECT
        seller_id,
        product_id,
        coalesce(category, 'Unknown') AS category,
        count(*) AS reviewed_orders,
        count(*) FILTER (WHERE bad_review = 1) AS bad_orders,
        avg(review_score) AS avg_review_score
    FROM order_seller_facts
    JOIN (SELECT DISTINCT order_id, seller_id, product_id, category FROM order_line_categories)
        USING (order_id, seller_id)
    WHERE on_time_delivery = 1 AND review_score IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(peer.bad_orders) AS peer_bad, sum(peer.reviewed_orders) AS peer_orders
    FROM counted own
    LEFT JOIN counted peer ON peer.category = own.category AND peer.seller_id != own.seller_id
    GROUP BY ALL
)
SELECT
    * EXCLUDE (peer_bad, peer_orders),
    peer_bad / peer_orders AS peer_bad_rate,
    (bad_orders * peer_orders - reviewed_orders * peer_bad) / peer_orders AS excess_bad_orders,
    row_number() OVER (PARTITION BY seller_id ORDER BY excess_bad_orders DESC NULLS LAST, product_id)
        AS audit_rank
FROM compared
