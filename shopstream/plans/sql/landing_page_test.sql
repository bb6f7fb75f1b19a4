WITH launch AS (
    SELECT MIN(website_pageview_id) AS l FROM website_pageviews
    WHERE pageview_url = '/lander-1' AND created_at IS NOT NULL
), views AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
), chosen AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at < TIMESTAMP '2014-07-28 00:00:00'
      AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
), first_after AS (
    SELECT v.website_session_id, MIN(v.website_pageview_id) AS first_pv
    FROM views v, launch
    WHERE v.website_pageview_id > launch.l
    GROUP BY v.website_session_id
), counts AS (
    SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n_views
    FROM views GROUP BY website_session_id
), landed AS (
    SELECT c.website_session_id, v.pageview_url AS landing_page, n.n_views
    FROM chosen c
    JOIN first_after f ON f.website_session_id = c.website_session_id
    JOIN views v ON v.website_pageview_id = f.first_pv
    JOIN counts n ON n.website_session_id = c.website_session_id
    WHERE v.pageview_url IN ('/home', '/lander-1')
)
SELECT landing_page,
       COUNT(*) AS total_sessions,
       COUNT(*) FILTER (WHERE n_views = 1) AS bounced_sessions,
       ((20000 * COUNT(*) FILTER (WHERE n_views = 1) + COUNT(*)) // (2 * COUNT(*))) / 10000.0 AS bounce_rate
FROM landed
GROUP BY landing_page
