WITH v AS (
    SELECT DISTINCT website_pageview_id AS id, p.created_at, website_session_id, pageview_url, user_id
    FROM website_pageviews p JOIN website_sessions s USING (website_session_id)
    WHERE p.created_at IS NOT NULL
),
m AS (
    SELECT *, CASE WHEN created_at - LAG(created_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM v WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
),
n AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY created_at, id) AS visit FROM m)
SELECT user_id, visit::BIGINT AS visit_number, MIN(created_at) AS started_at, MAX(created_at) AS ended_at,
       FIRST(pageview_url ORDER BY created_at, id) AS entry_page, LAST(pageview_url ORDER BY created_at, id) AS exit_page,
       COUNT(*) AS views, COUNT(DISTINCT website_session_id) AS sessions
FROM n GROUP BY 1, 2
