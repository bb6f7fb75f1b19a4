WITH chosen AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-06-14 00:00:00'
), views AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
), per_session AS (
    SELECT c.website_session_id,
           MIN(v.website_pageview_id) AS first_pv,
           COUNT(DISTINCT v.website_pageview_id) AS n_views
    FROM chosen c JOIN views v ON v.website_session_id = c.website_session_id
    GROUP BY c.website_session_id
), landed AS (
    SELECT p.* FROM per_session p JOIN views v ON v.website_pageview_id = p.first_pv
    WHERE v.pageview_url = '/home'
)
SELECT COUNT(*) AS total_sessions,
       COUNT(*) FILTER (WHERE n_views = 1) AS bounced_sessions,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE ((20000 * COUNT(*) FILTER (WHERE n_views = 1) + COUNT(*)) // (2 * COUNT(*))) / 10000.0
       END AS bounce_rate
FROM landed
