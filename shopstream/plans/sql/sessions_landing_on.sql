WITH firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv
    FROM website_pageviews GROUP BY website_session_id
)
SELECT DISTINCT s.website_session_id, v.pageview_url AS landing_page
FROM website_sessions s
JOIN firsts f ON f.website_session_id = s.website_session_id
JOIN website_pageviews v ON v.website_pageview_id = f.first_pv
WHERE v.pageview_url IN ('/home', '/lander-1')
