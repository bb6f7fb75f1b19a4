WITH views AS (
    SELECT DISTINCT website_session_id, website_pageview_id, pageview_url FROM website_pageviews
), ordered AS (
    SELECT website_session_id, pageview_url AS to_url,
           lag(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS from_url,
           lag(website_pageview_id) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS prev_id
    FROM views
)
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions
FROM ordered WHERE prev_id IS NOT NULL
GROUP BY from_url, to_url
