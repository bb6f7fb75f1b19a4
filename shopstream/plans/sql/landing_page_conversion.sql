WITH per_session AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv, COUNT(DISTINCT website_pageview_id) AS n_views
    FROM website_pageviews GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), facts AS (
    SELECT s.website_session_id, u.pageview_url AS landing_page, p.n_views
    FROM website_sessions s JOIN per_session p ON p.website_session_id = s.website_session_id
    JOIN urls u ON u.website_pageview_id = p.first_pv
), g AS (
    SELECT f.landing_page, COUNT(DISTINCT f.website_session_id) AS sessions,
           COUNT(DISTINCT CASE WHEN f.n_views = 1 THEN f.website_session_id END) AS bounced_sessions,
           COUNT(DISTINCT o.order_id) AS orders
    FROM facts f LEFT JOIN web_orders o ON o.website_session_id = f.website_session_id
    GROUP BY 1
)
SELECT landing_page, sessions, bounced_sessions, orders, CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * bounced_sessions + sessions) // (2 * sessions)) / 10000.0 END AS bounce_rate,
       CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * orders + sessions) // (2 * sessions)) / 10000.0 END AS order_rate
FROM g
