WITH pairs AS (
    SELECT o.primary_product_id, i.product_id AS cross_sell_product_id, COUNT(DISTINCT o.order_id) AS orders
    FROM web_orders o
    LEFT JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0
    GROUP BY 1, 2
), totals AS (
    SELECT primary_product_id, COUNT(*) AS n FROM web_orders GROUP BY 1
)
SELECT p.primary_product_id, p.cross_sell_product_id, p.orders, CASE WHEN t.n = 0 THEN NULL ELSE ((20000 * p.orders + t.n) // (2 * t.n)) / 10000.0 END AS share
FROM pairs p JOIN totals t ON t.primary_product_id = p.primary_product_id
