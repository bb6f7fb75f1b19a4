WITH chosen AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2012-06-01 00:00:00' AND TIMESTAMP '2012-08-31 00:00:00'
      AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
), per_session AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv,
           COUNT(DISTINCT website_pageview_id) AS n_views
    FROM website_pageviews GROUP BY website_session_id
), views AS (
    SELECT DISTINCT website_pageview_id, created_at, pageview_url FROM website_pageviews
), facts AS (
    SELECT c.website_session_id, v.created_at AS landing_at, v.pageview_url AS landing_page,
           COALESCE(p.n_views, 0) AS n_views
    FROM chosen c
    LEFT JOIN per_session p ON p.website_session_id = c.website_session_id
    LEFT JOIN views v ON v.website_pageview_id = p.first_pv
)
SELECT CAST(strftime(landing_at, '%U') AS INTEGER) AS week_num,
       MIN(CAST(landing_at AS DATE)) AS start_of_week,
       COUNT(DISTINCT CASE WHEN landing_page = '/home' THEN website_session_id END) AS home_sessions,
       COUNT(DISTINCT CASE WHEN landing_page = '/lander-1' THEN website_session_id END) AS lander_1_sessions,
       ((20000 * COUNT(DISTINCT CASE WHEN n_views = 1 THEN website_session_id END)
         + COUNT(DISTINCT website_session_id)) // (2 * COUNT(DISTINCT website_session_id))) / 100.0
         AS bounce_rate_pct
FROM facts
GROUP BY CAST(strftime(landing_at, '%U') AS INTEGER)
