SELECT CAST(s.created_at AS DATE) AS day, CASE WHEN lower(trim(s.utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(s.utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(s.utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN s.utm_source IS NOT NULL THEN 'paid_other' WHEN s.http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at IS NOT NULL
GROUP BY 1, 2
