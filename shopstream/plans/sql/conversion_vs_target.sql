WITH grouped AS (
    SELECT s.utm_source, s.utm_campaign, s.device_type,
           COUNT(DISTINCT s.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders
    FROM website_sessions s
    LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
    WHERE s.created_at < TIMESTAMP '2012-05-11 00:00:00'
    GROUP BY 1, 2, 3
)
SELECT utm_source, utm_campaign, device_type, sessions, orders,
       ((20000 * orders + sessions) // (2 * sessions)) / 100.0 AS conversion_rate_pct,
       sign(100 * orders - 4 * sessions)
         * ((200 * abs(100 * orders - 4 * sessions) + sessions) // (2 * sessions)) / 100.0 AS gap_pct,
       100 * orders >= 4 * sessions AS meets_target
FROM grouped
