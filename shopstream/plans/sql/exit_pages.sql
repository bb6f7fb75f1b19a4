WITH views AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
), last_view AS (
    SELECT website_session_id, MAX(website_pageview_id) AS last_id FROM views GROUP BY 1
), exits AS (
    SELECT v.pageview_url, COUNT(*) AS exits
    FROM last_view l JOIN views v ON v.website_pageview_id = l.last_id GROUP BY 1
), per_url AS (
    SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS views FROM views GROUP BY 1
)
SELECT u.pageview_url, u.views, COALESCE(e.exits, 0) AS exits, CASE WHEN u.views = 0 THEN NULL ELSE ((20000 * COALESCE(e.exits, 0) + u.views) // (2 * u.views)) / 10000.0 END AS exit_rate
FROM per_url u LEFT JOIN exits e ON e.pageview_url = u.pageview_url
