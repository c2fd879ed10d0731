-- uses: dropped_order_lines, order_seller_facts, seller_month_scores, latest_seller_snapshot
-- uses: item_review_rows
WITH amounts (stage, seller_id, amount) AS (
    SELECT 'order_items', seller_id, price FROM order_items
    UNION ALL
    SELECT 'dropped_order_lines', seller_id, price FROM dropped_order_lines
    UNION ALL
    SELECT 'order_seller_facts', seller_id, gmv FROM order_seller_facts
    UNION ALL
    SELECT 'seller_month_scores', seller_id, gmv FROM seller_month_scores
    UNION ALL
    SELECT 'latest_seller_snapshot', seller_id, lifetime_gmv FROM latest_seller_snapshot
    UNION ALL
    SELECT 'item_review_rows', seller_id, price FROM item_review_rows
)
SELECT
    stages.stage,
    count(amounts.stage) AS row_count,
    count(DISTINCT seller_id) AS sellers,
    coalesce(sum(amount::DECIMAL(28, 2)), 0)::DOUBLE AS total_gmv
FROM unnest([
    'order_items', 'dropped_order_lines', 'order_seller_facts', 'seller_month_scores',
    'latest_seller_snapshot', 'item_review_rows'
]) AS stages (stage)
LEFT JOIN amounts ON amounts.stage = stages.stage
GROUP BY stages.stage
