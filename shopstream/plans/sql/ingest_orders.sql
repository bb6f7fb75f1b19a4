SELECT o.* FROM web_orders o
JOIN (SELECT order_id, SUM(price_usd) AS p, SUM(cogs_usd) AS c FROM order_items GROUP BY 1) i
  ON i.order_id = o.order_id
WHERE o.price_usd = i.p AND o.cogs_usd = i.c
