WITH views AS (
    SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url
    FROM website_pageviews
), per_session AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pageview_id,
           COUNT(DISTINCT website_pageview_id) AS n_views
    FROM views GROUP BY website_session_id
)
SELECT s.website_session_id, p.first_pageview_id, v.pageview_url AS landing_page,
       v.created_at AS landing_at, COALESCE(p.n_views, 0) AS n_views
FROM website_sessions s
LEFT JOIN per_session p ON p.website_session_id = s.website_session_id
LEFT JOIN views v ON v.website_pageview_id = p.first_pageview_id
