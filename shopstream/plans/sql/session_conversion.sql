SELECT COUNT(DISTINCT s.website_session_id) AS num_sessions,
       COUNT(DISTINCT o.order_id) AS num_orders,
       CASE WHEN COUNT(DISTINCT s.website_session_id) = 0 THEN NULL
            ELSE ((20000 * COUNT(DISTINCT o.order_id) + COUNT(DISTINCT s.website_session_id))
                  // (2 * COUNT(DISTINCT s.website_session_id))) / 100.0 END AS conversion_rate_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-04-14 00:00:00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
