WITH landing AS (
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
), billing AS (
WITH launch AS (
    SELECT MIN(website_pageview_id) AS b FROM website_pageviews WHERE pageview_url = '/billing-2'
), seen AS (
    SELECT DISTINCT v.pageview_url AS billing_page, v.website_session_id
    FROM website_pageviews v, launch
    WHERE v.website_pageview_id > launch.b
      AND v.created_at < TIMESTAMP '2012-11-10 00:00:00'
      AND v.pageview_url IN ('/billing', '/billing-2')
)
SELECT s.billing_page,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       ((20000 * COUNT(DISTINCT o.order_id) + COUNT(DISTINCT s.website_session_id))
        // (2 * COUNT(DISTINCT s.website_session_id))) / 10000.0 AS order_rate
FROM seen s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY s.billing_page
), arms AS (
    SELECT 'landing' AS test, '/home' AS control_page, '/lander-1' AS variant_page,
           (SELECT total_sessions FROM landing WHERE landing_page = '/home') AS n_c,
           (SELECT bounced_sessions FROM landing WHERE landing_page = '/home') AS x_c,
           (SELECT total_sessions FROM landing WHERE landing_page = '/lander-1') AS n_v,
           (SELECT bounced_sessions FROM landing WHERE landing_page = '/lander-1') AS x_v
    UNION ALL
    SELECT 'billing', '/billing', '/billing-2',
           (SELECT sessions FROM billing WHERE billing_page = '/billing'),
           (SELECT orders FROM billing WHERE billing_page = '/billing'),
           (SELECT sessions FROM billing WHERE billing_page = '/billing-2'),
           (SELECT orders FROM billing WHERE billing_page = '/billing-2')
)
SELECT test, control_page, variant_page,
       CASE WHEN n_c IS NULL OR n_c = 0 OR x_c IS NULL THEN NULL ELSE sign(x_c) * ((2 * 10000 * abs(x_c) + n_c) // (2 * n_c)) / 10000.0 END AS control_rate,
       CASE WHEN n_v IS NULL OR n_v = 0 OR x_v IS NULL THEN NULL ELSE sign(x_v) * ((2 * 10000 * abs(x_v) + n_v) // (2 * n_v)) / 10000.0 END AS variant_rate,
       CASE WHEN n_c = 0 OR n_v = 0 THEN NULL ELSE
       CASE WHEN (n_v * n_c) IS NULL OR (n_v * n_c) = 0 OR (x_v * n_c - x_c * n_v) IS NULL THEN NULL ELSE sign((x_v * n_c - x_c * n_v)) * ((2 * 10000 * abs((x_v * n_c - x_c * n_v)) + (n_v * n_c)) // (2 * (n_v * n_c))) / 10000.0 END END AS lift_points,
       CASE WHEN n_c = 0 OR n_v = 0 THEN NULL ELSE
       CASE WHEN (n_v * x_c) IS NULL OR (n_v * x_c) = 0 OR (x_v * n_c - x_c * n_v) IS NULL THEN NULL ELSE sign((x_v * n_c - x_c * n_v)) * ((2 * 10000 * abs((x_v * n_c - x_c * n_v)) + (n_v * x_c)) // (2 * (n_v * x_c))) / 100.0 END END AS lift_relative_pct
FROM arms
