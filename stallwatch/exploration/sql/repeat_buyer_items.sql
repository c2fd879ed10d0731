-- uses: item_review_rows, repeat_buyers
SELECT *
FROM item_review_rows
SEMI JOIN repeat_buyers USING (seller_id, customer_unique_id)
