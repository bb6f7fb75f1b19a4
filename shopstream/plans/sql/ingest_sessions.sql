SELECT * FROM website_sessions WHERE created_at IS NOT NULL
