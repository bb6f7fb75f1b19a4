SELECT utm_source, utm_campaign, http_referer AS referring_domain,
       COUNT(DISTINCT website_session_id) AS num_sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-04-12 00:00:00'
GROUP BY 1, 2, 3
