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
), launch AS (
    SELECT MIN(website_pageview_id) AS b FROM website_pageviews WHERE pageview_url = '/billing-2'
), seen AS (
    SELECT DISTINCT v.pageview_url AS billing_page, v.website_session_id
    FROM website_pageviews v, launch
    WHERE v.website_pageview_id > launch.b AND v.created_at < TIMESTAMP '2012-11-10 00:00:00'
      AND v.pageview_url IN ('/billing', '/billing-2')
), billing AS (
    SELECT x.billing_page, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM web_orders o WHERE o.website_session_id = x.website_session_id)) AS x
    FROM seen x GROUP BY 1
), arms AS (
    SELECT 'landing' AS test,
           (SELECT total_sessions FROM landing WHERE landing_page = '/home') AS n_c,
           (SELECT bounced_sessions FROM landing WHERE landing_page = '/home') AS x_c,
           (SELECT total_sessions FROM landing WHERE landing_page = '/lander-1') AS n_v,
           (SELECT bounced_sessions FROM landing WHERE landing_page = '/lander-1') AS x_v
    UNION ALL
    SELECT 'billing',
           (SELECT n FROM billing WHERE billing_page = '/billing'),
           (SELECT x FROM billing WHERE billing_page = '/billing'),
           (SELECT n FROM billing WHERE billing_page = '/billing-2'),
           (SELECT x FROM billing WHERE billing_page = '/billing-2')
), p AS (
    SELECT *, x_c::DOUBLE / n_c AS p_c, x_v::DOUBLE / n_v AS p_v,
           (x_c + x_v)::DOUBLE / (n_c + n_v) AS pooled
    FROM arms
)
SELECT test, n_c AS n_control, x_c AS x_control, n_v AS n_variant, x_v AS x_variant,
       CASE WHEN n_c > 0 AND n_v > 0 THEN p_v - p_c END AS diff,
       CASE WHEN n_c > 0 AND n_v > 0 AND pooled * (1 - pooled) * (1.0 / n_c + 1.0 / n_v) <> 0
            THEN (p_v - p_c) / sqrt(pooled * (1 - pooled) * (1.0 / n_c + 1.0 / n_v)) END AS z,
       CASE WHEN n_c > 0 AND n_v > 0
            THEN (p_v - p_c) - 1.959964 * sqrt(p_c * (1 - p_c) / n_c + p_v * (1 - p_v) / n_v) END AS ci_low,
       CASE WHEN n_c > 0 AND n_v > 0
            THEN (p_v - p_c) + 1.959964 * sqrt(p_c * (1 - p_c) / n_c + p_v * (1 - p_v) / n_v) END AS ci_high
FROM p
