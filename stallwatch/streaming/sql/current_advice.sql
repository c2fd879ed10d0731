-- uses: actions_and_priorities, latest_seller_snapshot
SELECT a.*, lifetime_gmv
FROM actions_and_priorities a
JOIN latest_seller_snapshot USING (seller_id, order_month)
