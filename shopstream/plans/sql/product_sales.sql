SELECT i.product_id, CAST(date_trunc('month', i.created_at) AS DATE) AS month, p.product_name,
       COUNT(*) AS items_sold, COUNT(*) FILTER (WHERE i.is_primary_item = 1) AS primary_items,
       CAST(SUM(i.price_usd) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(SUM(i.price_usd - i.cogs_usd) AS DECIMAL(20,2)) AS margin_usd
FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
