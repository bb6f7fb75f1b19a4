WITH launch AS (
    SELECT MIN(website_pageview_id) AS b FROM website_pageviews WHERE pageview_url = '/billing-2'
), seen AS (
    SELECT DISTINCT v.pageview_url AS billing_page, s.device_type, v.website_session_id
    FROM website_pageviews v JOIN website_sessions s ON s.website_session_id = v.website_session_id, launch
    WHERE v.website_pageview_id > launch.b AND v.created_at < TIMESTAMP '2012-11-10 00:00:00'
      AND v.pageview_url IN ('/billing', '/billing-2')
), g AS (
    SELECT x.billing_page, x.device_type, COUNT(DISTINCT x.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders
    FROM seen x LEFT JOIN web_orders o ON o.website_session_id = x.website_session_id
    GROUP BY 1, 2
)
SELECT billing_page, device_type, sessions, orders, CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * orders + sessions) // (2 * sessions)) / 10000.0 END AS order_rate FROM g
