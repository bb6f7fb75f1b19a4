SELECT pageview_url AS web_page, COUNT(DISTINCT website_session_id) AS num_sessions
FROM website_pageviews
WHERE created_at < TIMESTAMP '2012-06-09 00:00:00'
GROUP BY pageview_url
