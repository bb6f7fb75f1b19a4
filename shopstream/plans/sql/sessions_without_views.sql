SELECT website_session_id, created_at, utm_source, utm_campaign, device_type, http_referer
FROM website_sessions s
WHERE NOT EXISTS (SELECT 1 FROM website_pageviews v WHERE v.website_session_id = s.website_session_id)
