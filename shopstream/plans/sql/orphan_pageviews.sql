SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url
FROM website_pageviews
WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
