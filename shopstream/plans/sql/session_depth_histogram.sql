WITH per_session AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv, COUNT(DISTINCT website_pageview_id) AS n_views
    FROM website_pageviews GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), depth AS (
    SELECT s.website_session_id, COALESCE(p.n_views, 0) AS n_views
    FROM website_sessions s LEFT JOIN per_session p ON p.website_session_id = s.website_session_id
)
SELECT d.n_views, COUNT(DISTINCT d.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM depth d LEFT JOIN web_orders o ON o.website_session_id = d.website_session_id
GROUP BY 1
