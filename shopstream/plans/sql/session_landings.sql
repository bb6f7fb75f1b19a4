WITH chosen AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2012-06-01 00:00:00' AND TIMESTAMP '2012-08-31 00:00:00'
      AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
), firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv
    FROM website_pageviews GROUP BY website_session_id
), views AS (
    SELECT DISTINCT website_pageview_id, created_at, pageview_url FROM website_pageviews
)
SELECT c.website_session_id, v.created_at AS landing_at, v.pageview_url AS landing_page
FROM chosen c
LEFT JOIN firsts f ON f.website_session_id = c.website_session_id
LEFT JOIN views v ON v.website_pageview_id = f.first_pv
