SELECT s.device_type,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       ((20000 * COUNT(DISTINCT o.order_id) + COUNT(DISTINCT s.website_session_id))
        // (2 * COUNT(DISTINCT s.website_session_id))) / 100.0 AS conversion_rate_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-05-11 00:00:00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY s.device_type
