WITH s AS (
    SELECT website_session_id, CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel, lower(trim(device_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS device_norm FROM website_sessions
), g AS (
    SELECT s.channel, s.device_norm, COUNT(DISTINCT s.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders
    FROM s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT channel, device_norm, sessions, orders, CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * orders + sessions) // (2 * sessions)) / 100.0 END AS conversion_rate_pct FROM g
