SELECT pageview_url, MIN(created_at) AS first_seen_at, MAX(created_at) AS last_seen_at,
       MIN(website_pageview_id) AS first_pageview_id, COUNT(DISTINCT website_pageview_id) AS views,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_pageviews GROUP BY pageview_url
