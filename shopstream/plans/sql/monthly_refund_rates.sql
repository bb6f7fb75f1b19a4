WITH g AS (
    SELECT i.product_id, CAST(date_trunc('month', i.created_at) AS DATE) AS month,
           COUNT(DISTINCT i.order_item_id) AS items_sold,
           COUNT(DISTINCT r.order_item_id) AS items_refunded,
           CAST(COALESCE(SUM(r.refund_amount_usd), 0) AS DECIMAL(20,2)) AS refund_usd
    FROM order_items i LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
    GROUP BY 1, 2
)
SELECT product_id, month, items_sold, items_refunded, refund_usd, CASE WHEN items_sold = 0 THEN NULL ELSE ((20000 * items_refunded + items_sold) // (2 * items_sold)) / 10000.0 END AS refund_rate
FROM g
