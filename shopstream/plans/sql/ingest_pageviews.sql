SELECT DISTINCT * FROM website_pageviews
WHERE created_at IS NOT NULL
  AND website_session_id IN (SELECT website_session_id FROM website_sessions)
