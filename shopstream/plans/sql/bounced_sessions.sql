WITH per_session AS (
    SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n_views,
           MIN(website_pageview_id) AS first_pv
    FROM website_pageviews GROUP BY website_session_id
)
SELECT DISTINCT s.website_session_id, v.pageview_url AS landing_page
FROM website_sessions s
JOIN per_session p ON p.website_session_id = s.website_session_id
JOIN website_pageviews v ON v.website_pageview_id = p.first_pv
WHERE p.n_views = 1
