WITH s AS (
    SELECT website_session_id, CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel FROM website_sessions
), g AS (
    SELECT s.channel, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
           CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
           CAST(COALESCE(SUM(o.price_usd - o.cogs_usd), 0) AS DECIMAL(20,2)) AS margin_usd
    FROM s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1
)
SELECT channel, sessions, orders, revenue_usd, margin_usd,
       CASE WHEN sessions = 0 THEN NULL ELSE CAST(((2 * CAST(round(revenue_usd * 100) AS HUGEINT) + sessions) // (2 * sessions)) / 100.0 AS DECIMAL(20,2)) END AS revenue_per_session,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(((2 * CAST(round(revenue_usd * 100) AS HUGEINT) + orders) // (2 * orders)) / 100.0 AS DECIMAL(20,2)) END AS revenue_per_order
FROM g
